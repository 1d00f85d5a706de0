"""The match-level changes made to a release by a merge, a withdrawal or a batch of live balls."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Release


@dataclass(frozen=True)
class ChangeSet:
    """The changed ``matches`` and their new rows (``arrived``) in each table updated so far.

    ``renamed`` holds the player ids that were added to or removed from the register, or whose
    display name changed. It is None if the register cannot have changed.
    """

    matches: Upsert
    arrived: Mapping[str, DataFrame]
    renamed: DataFrame | None = None

    @property
    def release(self) -> Release:
        """The release that the change is applied to."""
        return self.matches.release

    def departed(self) -> dict[str, DataFrame]:
        """Return the previous rows of the changed matches for each table in ``arrived``."""
        return {name: self.matches.old_rows(name) for name in self.arrived}

    def touching(self, *id_dfs: DataFrame | None) -> Upsert:
        """Return an upsert for the union of other affected ids, staged to avoid recomputation."""
        affected_ids = reduce(DataFrame.union, (df for df in id_dfs if df is not None))
        return Upsert.staged(self.release, affected_ids)
