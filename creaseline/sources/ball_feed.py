"""Streaming source for live scoring events, which land in a folder as Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.sources import schemas


def read_ball_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed as a stream. Jobs accept any source with this schema, e.g. a message broker."""
    reader = spark.readStream.schema(schemas.BALL_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
