"""An index of every name variant in the register, for point lookups without a full scan.

The index is a Parquet table sorted by name, with small row groups. Min/max statistics prune all but
one row group, and its Bloom filter prunes that one too if the name is absent.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators.people import find_players

NAMES_PER_ROW_GROUP = 20_000


def write_name_index(
    register: DataFrame, path: str, names_per_group: int = NAMES_PER_ROW_GROUP
) -> None:
    """Write the ``find_players`` results for every name to ``path``, which must not exist."""
    options = {
        "parquet.block.row.count.limit": names_per_group,
        "parquet.bloom.filter.enabled#name": True,
        "parquet.bloom.filter.expected.ndv#name": names_per_group,
        # Parquet omits the Bloom filter for dictionary-encoded columns.
        "parquet.enable.dictionary#name": False,
    }
    find_players(register).orderBy("name", "player_id").write.options(
        **options
    ).parquet(path)


def look_up_names(spark: SparkSession, path: str, names: Collection[str]) -> DataFrame:
    """Return the indexed rows for a few names. For bulk lookups, use ``find_players`` instead."""
    return spark.read.parquet(path).where(F.col("name").isin(list(names)))
