"""Upsert rows by ID into published tables, reading only the affected buckets."""

from functools import cache, partial

from pyspark.sql import DataFrame

from creaseline.runtime.sizing import broadcast_ids_if_small
from creaseline.sinks.layout import Bucketing
from creaseline.sinks.warehouse import Release, BuildTables


class Upsert:
    """An upsert for a set of changed IDs, such as one batch of matches, within a release.

    The columns of ``ids`` are the join keys and must exist in the target tables. A table that is
    not yet published is created with ``buckets`` buckets, or one by default.
    """

    def __init__(
        self,
        release: Release,
        ids: DataFrame,
        buckets: int | None = None,
        distinct: bool = False,
    ):
        self.release = release
        self.ids = ids
        self.buckets = buckets
        self._lookup = broadcast_ids_if_small(ids if distinct else ids.distinct())
        self._touched = cache(lambda bucketing: bucketing.touched_by(ids))

    @classmethod
    def staged(
        cls, release: Release, ids: DataFrame, buckets: int | None = None
    ) -> "Upsert":
        """Create an upsert whose IDs are deduplicated and materialized once, for reuse in joins."""
        return cls(release, release.stage(ids.distinct()), buckets, distinct=True)

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match one of the IDs."""
        return rows.join(self._lookup, self.ids.columns, "left_semi").select(
            *rows.columns
        )

    def apart_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match none of the IDs."""
        return rows.join(self._lookup, self.ids.columns, "left_anti").select(
            *rows.columns
        )

    def old_rows(self, name: str, initial: DataFrame | None = None) -> DataFrame:
        """Return the rows for the IDs from before this release, or ``initial`` for a new table."""
        published = self.release.published
        if name in published or initial is None:
            return self.among(self._nearby(published, name))
        return initial

    def new_rows(self, name: str) -> DataFrame:
        """Return a table's current rows for the IDs in the in-progress release."""
        return self.among(self._nearby(self.release, name))

    def replace(
        self, name: str, rows: DataFrame, source: DataFrame | None = None
    ) -> DataFrame:
        """Replace the existing rows for the IDs with ``rows``, and return them as read back.

        IDs with no new rows are deleted. The table's existing columns are preserved. For
        ``source``, see ``Release``.
        """
        release = self.release
        published = self.release.published
        if name not in published:
            bucketing = Bucketing(self.ids.columns[0], self.buckets or 1)
            return self.among(release.write(name, rows, bucketing))
        existing_df = self._nearby(published, name)
        rows = rows.selectExpr(*existing_df.columns)
        if bucketing := published.bucketing(name):
            affected_buckets = self._touched(bucketing)
            filter_unchanged = partial(self._staying, bucketing)
            return self.among(
                release.rewrite(name, rows, affected_buckets, filter_unchanged, source)
            )
        return self.among(release.write(name, self.apart_from(existing_df).union(rows)))

    def replace_within(self, groups: "Upsert", name: str, rows: DataFrame) -> DataFrame:
        """Like ``replace``, but for a table that is bucketed by the IDs of ``groups``.

        Every inserted or deleted row must belong to one of those groups. Returns all their rows.
        """
        release = self.release
        existing_df = groups._nearby(self.release.published, name)
        rows = rows.selectExpr(*existing_df.columns)
        if bucketing := release.published.bucketing(name):
            affected_buckets = groups._touched(bucketing)
            release.rewrite(
                name, rows, affected_buckets, lambda df, _: self.apart_from(df)
            )
        else:
            release.write(name, self.apart_from(existing_df).union(rows))
        return groups.new_rows(name)

    def _staying(
        self, bucketing: Bucketing, rows: DataFrame, bucket: int | None
    ) -> DataFrame:
        """Like ``apart_from``, but a single-bucket job receives only that bucket's IDs."""
        if bucket is None:
            return self.apart_from(rows)
        bucket_keys = self._lookup.where(bucketing.bucket() == bucket)
        return rows.join(bucket_keys, self.ids.columns, "left_anti").select(
            *rows.columns
        )

    def _nearby(self, tables: BuildTables, name: str) -> DataFrame:
        bucketing = tables.bucketing(name)
        return (
            tables.buckets_of(name, self._touched(bucketing))
            if bucketing
            else tables[name]
        )
