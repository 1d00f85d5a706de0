"""Profile the fields and types found in match files, including those not in the schema.

A fixed schema cannot capture unknown fields, so each task traverses the raw JSON of its files. It
emits one count per file, path and type (about a hundred rows per file), which Spark aggregates.
"""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from creaseline.runtime.shipping import ship_package
from creaseline.sources import schemas

# Objects keyed by team or person name. Their members are collapsed into one wildcard path.
NAME_KEYED_PATHS = ("$.info.players", "$.info.registry.people")

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}
_FIELD_COUNTS_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "json_type": pa.string(), "n": pa.int64()})
)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _group_children_by_path(path: str, values: list) -> dict[str, list]:
    """Group the direct children of the values at ``path`` by their JSON path."""
    children = {}
    is_keyed_by_name = path in NAME_KEYED_PATHS
    for value in values:
        if isinstance(value, dict):
            for key, child in value.items():
                children.setdefault(".*" if is_keyed_by_name else f".{key}", []).append(
                    child
                )
        elif isinstance(value, list):
            children.setdefault("[]", []).extend(value)
    return {
        path + suffix.encode(errors="replace").decode(): nodes
        for suffix, nodes in children.items()
    }


def _count_document_fields(body: str) -> list[tuple[str, str, int]]:
    try:
        root = json.loads(body, parse_int=float, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return []
    counts = Counter()
    stack = (
        [*_group_children_by_path("$", [root]).items()]
        if isinstance(root, dict)
        else []
    )
    while stack:
        path, values = stack.pop()
        for value_type, count in Counter(map(type, values)).items():
            counts[path, _JSON_TYPES.get(value_type, "null")] += count
        stack += _group_children_by_path(path, values).items()
    return [(*field, count) for field, count in counts.items()]


def _count_batch_fields(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [_count_document_fields(body.as_py() or "") for body in bodies],
        _FIELD_COUNTS_TYPE,
    )


def _iter_schema_paths(data_type: DataType, path: str = "$") -> Iterator[str]:
    yield path
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_schema_paths(field.dataType, f"{path}.{field.name}")
    elif isinstance(data_type, ArrayType):
        yield from _iter_schema_paths(data_type.elementType, f"{path}[]")
    elif isinstance(data_type, MapType):
        yield from _iter_schema_paths(data_type.valueType, f"{path}.*")


def profile_fields(files: DataFrame) -> DataFrame:
    """Return one row per path and JSON type found in ``.json`` files containing a single object.

    Both accepted and rejected files are profiled. Each row has the field's occurrence and file
    counts, when it was first and last seen, and whether the document schema declares it. If an
    object has duplicate keys, the last value is used.
    """
    ship_package(files.sparkSession)
    field_counts = F.arrow_udf(
        _count_batch_fields, from_arrow_type(_FIELD_COUNTS_TYPE)
    )("body")
    declared_paths = list(
        _iter_schema_paths(DataType.fromDDL(schemas.match_document_schema()))
    )
    return (
        files.where("endswith(file_name, '.json')")
        .select("file_name", "modified_at", F.inline_outer(field_counts))
        .where("path IS NOT NULL")
        .groupBy("path", "json_type")
        .agg(
            F.sum("n").alias("occurrences"),
            F.count("*").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
            F.min("file_name").alias("example_file"),
        )
        .withColumn("declared", F.col("path").isin(declared_paths))
    )
