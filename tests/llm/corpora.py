"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creaseline.llm.corpus import SCHEMAS

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """a b base belief component count digest earlier features group host keep_id kept key
    label n_words node number part path paths piece_ids prefix_tokens row row_key salt score shard
    shards size slot spans speaker turns was_cut""".split()


def prose(seed: int, words: int = 60) -> str:
    """Generate sentences of random pseudo-words. Different seeds share no long word n-grams."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu pan der".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(word + "." * (n % 9 == 8) for n, word in enumerate(random_words))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with new ones, suffixed with ``mark``."""
    return " ".join(
        f"new{n}x{mark}" if n in positions else w for n, w in enumerate(text.split())
    )


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build a corpus table from tuples, filling omitted trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame like ``arrow_table``, with extra columns to expose name collisions."""
    df = spark.createDataFrame(arrow_table(name, rows))
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("extra")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "documents", rows)
