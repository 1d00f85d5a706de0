"""Quarantine invalid matches and publish the rest, so a few failures don't block an export."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creaseline.operators.quality import (
    Thresholds,
    Validation,
    find_invalid_matches,
    validate,
)
from creaseline.plans.rebuild import export_if_valid
from creaseline.plans.tables import MATCH_TABLES
from creaseline.runtime.parallel import parallel_map
from creaseline.runtime.scratch import materialize
from creaseline.runtime.sizing import broadcast_if_small
from creaseline.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class TriageResult:
    """Released and quarantined tables, the release's validation, and its export path, if any."""

    released: Warehouse
    quarantined: Warehouse
    validation: Validation
    export_path: str | None


def _publish_tables(tables: Mapping[str, DataFrame], path: str) -> Warehouse:
    warehouse = Warehouse(tables["matches"].sparkSession, path)
    with warehouse.release(keep_others=False) as release:
        parallel_map(
            warehouse.spark, lambda name: release.write(name, tables[name]), tables
        )
    return warehouse


def quarantine_broken_matches(
    tables: Mapping[str, DataFrame], thresholds: Thresholds, output_path: str
) -> TriageResult:
    """Split the match tables into valid and invalid matches, keeping each match's rows together.

    Matches flagged by any check go to ``<output_path>/quarantine`` with their ``failed_checks``.
    The rest and all players go to ``<output_path>/release``, which is validated and, if all nine
    checks pass, exported to ``<output_path>/export``. The quarantine is published first, so no row
    is ever missing from both.
    """
    invalid_matches = broadcast_if_small(
        materialize(find_invalid_matches(tables), "broken")
    )
    invalid_tables = {
        n: tables[n].join(invalid_matches, "match_id").hint("rebalance")
        for n in MATCH_TABLES
    }
    valid_tables = {
        name: tables[name].join(invalid_matches, "match_id", "left_anti")
        for name in MATCH_TABLES
    }
    quarantined = _publish_tables(invalid_tables, f"{output_path}/quarantine")
    released = _publish_tables(
        valid_tables | {"players": tables["players"]}, f"{output_path}/release"
    )
    released.register()

    validation = validate({**released, "teams": tables["teams"]}, thresholds)
    export_path = f"{output_path}/export"
    is_exported = export_if_valid(validation, released, export_path)
    return TriageResult(
        released, quarantined, validation, export_path if is_exported else None
    )
