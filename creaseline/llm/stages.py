"""Run corpus stages in order, checkpointing each one so an interrupted job can resume."""

import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creaseline.errors import ConfigurationError
from creaseline.llm.corpus import read_table
from creaseline.runtime.filesystem import Folder

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageCheckpoint(NamedTuple):
    """Metadata for a completed stage: its source corpus and its output Parquet table."""

    corpus: str
    stage: str
    path: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> list[StageCheckpoint]:
    """Run each stage on the previous stage's output, starting from the corpus's documents.

    Each stage writes a table under ``output_dir``, followed by the checkpoint ``stage-<n>.json``.
    Checkpointed stages are skipped, so an interrupted job loses only the stage in progress. Nothing
    is overwritten or deleted: use a new ``output_dir`` if the corpus tables have changed.
    """
    folder = Folder(spark, output_dir)
    corpus = Folder(spark, corpus_dir).address()
    docs = read_table(spark, corpus_dir, "documents")
    checkpoints = []
    for number, (name, stage) in enumerate(stages, start=1):
        checkpoint_file = f"stage-{number}.json"
        if not folder.exists(checkpoint_file):
            path = folder.address(f"{name}-{uuid.uuid4().hex}")
            stage(spark, docs, corpus_dir).write.parquet(path)
            row_count = spark.read.parquet(path).count()
            folder.add_json(
                checkpoint_file,
                StageCheckpoint(corpus, name, path, row_count)._asdict(),
            )
        checkpoint = StageCheckpoint(**folder.read_json(checkpoint_file))
        if (checkpoint.corpus, checkpoint.stage) != (corpus, name):
            raise ConfigurationError(
                f"Stage {number} in {output_dir} is {checkpoint.stage} of {checkpoint.corpus}. "
                "Choose a new output folder."
            )
        logger.info("%s left %d rows in %s", name, checkpoint.rows, checkpoint.path)
        docs = spark.read.parquet(checkpoint.path)
        checkpoints.append(checkpoint)
    return checkpoints
