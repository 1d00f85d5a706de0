"""Preview the changes from merging corrected match files, without modifying the stored tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.rules import BALL_KEY, INNINGS_KEY
from creaseline.operators import differences
from creaseline.plans.intake import Intake
from creaseline.plans.tables import MATCH_TABLES
from creaseline.runtime.parallel import parallel_map
from creaseline.runtime.scratch import materialize
from creaseline.runtime.sizing import broadcast_if_small
from creaseline.sinks.warehouse import Warehouse

# Row keys for the tables that have one, used to pair stored rows with incoming rows.
ROW_KEYS = {"matches": ["match_id"], "innings": INNINGS_KEY, "deliveries": BALL_KEY}


def _find_corrected_match_ids(
    intake: Intake, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the match ids of accepted files that already exist in any match table."""
    stored_ids = reduce(
        DataFrame.union, (stored[name].select("match_id") for name in MATCH_TABLES)
    )
    ids = stored_ids.distinct().join(
        intake.documents.select("match_id"), "match_id", "left_semi"
    )
    return materialize(ids, "corrected")


def preview_corrections(
    intake: Intake, stored: Mapping[str, DataFrame], log_warehouse: Warehouse
) -> DataFrame:
    """Diff each corrected match against its stored rows in each of the six match tables.

    The rows that a merge would remove and add are published to ``log_warehouse`` as
    ``<table>_changes``. The result counts them per match and table, and lists the columns whose
    values differ. Only the rows of corrected matches are shuffled.
    """
    corrected_ids = _find_corrected_match_ids(intake, stored)

    def filter_corrected(df: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(corrected_ids), "match_id", "left_semi")

    documents = materialize(filter_corrected(intake.documents), "corrections")

    def diff_table(name: str) -> DataFrame:
        """Write the change log and return a row per match, stored row, change and changed column."""
        old_df = filter_corrected(stored[name])
        new_df = MATCH_TABLES[name].build(documents)
        changes = release.write(
            f"{name}_changes", differences.change_log(old_df, new_df)
        )
        findings = [
            corrected_ids.selectExpr(
                "match_id", "'match' AS finding", "string(NULL) AS column_name"
            ),
            old_df.selectExpr("match_id", "'stored'", "NULL"),
            changes.selectExpr("match_id", "change", "NULL"),
        ]
        if name in ROW_KEYS:
            changed_columns = differences.changed_columns(changes, ROW_KEYS[name])
            findings.append(
                changed_columns.selectExpr("match_id", "'column'", "column_name")
            )
        return reduce(DataFrame.union, findings).withColumn("table_name", F.lit(name))

    with log_warehouse.release(keep_others=False) as release:
        findings_by_table = parallel_map(log_warehouse.spark, diff_table, MATCH_TABLES)
    stored_count, removed_count, added_count = (
        F.count_if(F.col("finding") == finding)
        for finding in ("stored", "removed", "added")
    )
    return (
        reduce(DataFrame.union, findings_by_table.values())
        .groupBy("match_id", "table_name")
        .agg(
            stored_count.alias("stored_rows"),
            (stored_count - removed_count + added_count).alias("file_rows"),
            removed_count.alias("rows_removed"),
            added_count.alias("rows_added"),
            F.sort_array(F.collect_set("column_name")).alias("changed_columns"),
        )
    )
