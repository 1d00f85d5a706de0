"""Build a Spark session tuned for match documents.

Every job also runs in an externally created session; these settings only affect performance.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each match file row holds a whole document, so the default 4,096-row batch would be 160 MB.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Match files are about 40 KB; at the default 4 MB a task would get only 32 of them.
    "spark.sql.files.openCostInBytes": str(128 * 1024),
    # Every aggregation task zeroes one memory page at startup, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # A rebuild compiles several hundred classes, which thrashes the default cache of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Omit codegen stage ids from class names so identical stages share a class across plans.
    "spark.sql.codegen.useIdInClassName": "false",
    # Per-session class loaders would compile every generated class twice.
    "spark.sql.artifact.isolation.enabled": "false",
    # The Spark UI is disabled, so minimize the plan descriptions and history kept for it.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    # Release and index files track completed writes, so _SUCCESS markers are not needed.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # These two apply only if this process launches the JVM, so not under spark-submit.
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn1g -XX:InitialRAMPercentage=12 -XX:MetaspaceSize=512m"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``.

    In local mode, shuffle partitions default to one per core unless explicitly configured.
    """
    builder = SparkSession.builder.appName("creaseline")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and not spark.conf.get(partitions_key, None):
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark


def with_settings(df: DataFrame, settings: Mapping[str, str | int]) -> DataFrame:
    """Return ``df`` bound to a cloned session, so ``settings`` do not affect other jobs."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for key, value in [
        *spark.conf.getAll.items() - new_session.conf.getAll.items(),
        *settings.items(),
    ]:
        new_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
