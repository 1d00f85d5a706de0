"""Count rows during a write, or across multiple written tables in a single job."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, Observation
from pyspark.sql import functions as F


def counted(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return ``rows`` with an observation, and a function that gets the row count after the write.

    Call this after any shuffle. Retried tasks are counted exactly once only in the write stage.
    """
    observation = Observation()
    return (
        rows.observe(observation, F.expr("count(*) AS rows")),
        lambda: observation.get["rows"],
    )


def count_rows(
    reader: DataFrameReader, folders_by_table: Mapping[str, Sequence[str]], depth: int
) -> dict[str, int]:
    """Count rows per table, taking the table name from the folder ``depth`` levels above each file.

    Counting reads no data columns, so tables with different schemas can share one scan and one job.
    """
    counts = dict.fromkeys(folders_by_table, 0)
    paths = [
        path for table_folders in folders_by_table.values() for path in table_folders
    ]
    if paths:
        file_counts = (
            reader.schema("unread string")
            .load(paths)
            .groupBy("_metadata.file_path")
            .count()
        )
        table_name = F.expr(f"url_decode(split_part(file_path, '/', -{depth + 1}))")
        counts.update(
            map(tuple, file_counts.groupBy(table_name).sum("count").collect())
        )
    return counts
