"""Compile suffix automata on the executors and persist them to shared storage between passes."""

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from creaseline.llm.suffix_automaton import SuffixAutomaton
from creaseline.runtime.direct_files import is_reachable, resolve_filesystem
from creaseline.runtime.filesystem import Folder
from creaseline.runtime.scratch import create_scratch_folder
from creaseline.runtime.shipping import ship_package


@dataclass
class StoredAutomaton:
    """A handle to a serialized automaton, or to an empty one if ``address`` is None.

    If ``fetched`` is set, the file is resolved through ``SparkFiles``. Each task has its own copy
    of this object, so the loaded automaton is released when the task ends.
    """

    address: str | None = None
    fetched: bool = False

    @cached_property
    def value(self) -> SuffixAutomaton:
        """The automaton, loaded on first use."""
        if self.address is None:
            return SuffixAutomaton([])
        with self._open() as file:
            return pickle.loads(pq.ParquetFile(file).read()["automaton"][0].as_py())

    def _open(self) -> pa.NativeFile:
        if self.fetched:
            return pa.OSFile(SparkFiles.get(self.address))
        filesystem, path = resolve_filesystem(self.address)
        return filesystem.open_input_file(path)


def compile_automaton_shards(
    items: DataFrame,
    num_shards: int,
    compile_fn: Callable[[list[dict]], SuffixAutomaton],
) -> list[StoredAutomaton]:
    """Compile and store one automaton per ``share`` value. Always returns at least one."""

    def compile_shard(rows: pa.Table) -> pa.Table:
        serialized = pickle.dumps(compile_fn(rows.to_pylist()))
        return pa.table({"share": rows["share"][:1], "automaton": [serialized]})

    spark = items.sparkSession
    ship_package(spark)
    folder = Folder(spark, create_scratch_folder(spark, "automata"))
    grouped = items.repartition(num_shards, "share").groupBy("share")
    automata = grouped.applyInArrow(compile_shard, "share bigint, automaton binary")
    automata.write.parquet(f"{folder.path}/rows", partitionBy="share")
    files = sorted(folder.find("rows/share=*/*.parquet"))
    if not files:
        return [StoredAutomaton()]
    if is_reachable(folder.path):
        return [StoredAutomaton(folder.address(name)) for name in files]
    # Only Hadoop can read this filesystem, so have Spark copy the files to each executor's disk.
    spark.sparkContext.addFile(folder.path, recursive=True)
    folder_name = folder.path.rpartition("/")[2]
    return [StoredAutomaton(f"{folder_name}/{name}", fetched=True) for name in files]
