"""Schemas and reader for a corpus directory, which holds one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a table from a corpus directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{corpus_dir.rstrip('/')}/{table_name}.parquet"
    )
