"""Report precision and recall per toxicity threshold, for tuning on held-out labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.errors import ConfigurationError
from creaseline.runtime.scratch import materialize

THRESHOLD_STEPS = 100


def build_threshold_report(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``threshold, dropped, toxic_dropped, clean_dropped, precision, recall`` per threshold.

    Thresholds are 0, 0.01, ... 1. ``dropped`` counts all rows of ``doc_id, score`` at or above the
    threshold; the other metrics use only rows with a label in ``doc_id, toxic``. A ratio with a
    zero denominator is null. A null id or label counts as unlabelled, an id with conflicting labels
    is toxic, and duplicate score rows are each counted. Null scores and other columns are ignored,
    and empty input gives zero counts.
    """
    doc_labels = labels.where("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.expr("max(int(toxic)) > 0 AS is_toxic"))
    # Find the highest threshold a score meets. Flooring would be off by one for scores such as 0.29.
    nearest_step = F.round(F.col("score") * THRESHOLD_STEPS).cast("bigint")
    step = nearest_step - (F.col("score") < nearest_step / THRESHOLD_STEPS).cast(
        "bigint"
    )
    binned = scores.where("score IS NOT NULL").select("doc_id", step.alias("step"))
    binned = materialize(binned, "steps")
    labelled = binned.join(doc_labels, "doc_id")
    indicators = (
        binned.selectExpr(
            "step", "1 AS dropped", "0 AS toxic_dropped", "0 AS clean_dropped"
        )
        .union(labelled.selectExpr("step", "0", "int(is_toxic)", "int(NOT is_toxic)"))
        .union(
            scores.sparkSession.range(THRESHOLD_STEPS + 1).selectExpr(
                "id", "0", "0", "0"
            )
        )
    )
    # The unpartitioned windows are safe because they only process one row per threshold.
    cumulative_sums = [
        F.sum(F.sum(c)).over(Window.orderBy(F.desc("step")))
        for c in indicators.columns[1:]
    ]
    return (
        indicators.groupBy("step")
        .agg(*cumulative_sums)
        .toDF(*indicators.columns)
        .selectExpr(
            f"step / {THRESHOLD_STEPS} AS threshold",
            "* EXCEPT (step)",
            "try_divide(toxic_dropped, toxic_dropped + clean_dropped) AS precision",
            "try_divide(toxic_dropped, max(toxic_dropped) OVER ()) AS recall",
        )
    )


def select_threshold(report: DataFrame, min_precision: float) -> float:
    """Return the threshold with the highest recall among those that meet ``min_precision``.

    Ties are broken by fewest dropped rows, then by the threshold closest to 0.5.
    """
    candidates = report.where(F.col("precision") >= min_precision)
    best = candidates.orderBy(
        F.desc("recall"), "dropped", F.abs(F.col("threshold") - 0.5)
    ).first()
    if best is None:
        raise ConfigurationError(
            f"No threshold has a precision of {min_precision} on these labels."
        )
    return best.threshold
