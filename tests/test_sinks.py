"""Tests for publishing warehouse releases and exporting tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

from creaseline.errors import IncompleteExportError
from creaseline.runtime.filesystem import OwnedEntries
from creaseline.sinks import exports, layout
from creaseline.sinks.layout import Bucketing
from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Warehouse
from tests.builders import NOON, values

ID_BUCKETING = Bucketing("id", 8)


def ids(spark, *base_ids: int):
    return (
        spark.range(10)
        .where(F.col("id").isin(*base_ids))
        .selectExpr("string(100 * id) AS id")
    )


def test_release_publishes_tables_atomically(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.release() as release:
        release.write("a", ids(spark, 1))
        release.write("b", ids(spark, 1), ID_BUCKETING)
    with pytest.raises(KeyboardInterrupt), warehouse.release() as release:
        release.write("a", ids(spark, 2))
        release.write("b", ids(spark, 1, 2), ID_BUCKETING)
        raise KeyboardInterrupt
    assert {name: values(df) for name, df in Warehouse(spark, tmp_path).items()} == {
        "a": ["100"],
        "b": ["100"],
    }


def test_registered_tables_track_latest_release(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.release() as release:
        release.write("stays", ids(spark, 1))
        release.write("goes", ids(spark, 1))
    warehouse.register()
    with warehouse.release(keep_others=False) as release:
        release.write("stays", ids(spark, 2))
    assert values(spark.sql("SELECT id FROM stays")) == ["200"]
    assert not spark.catalog.tableExists("goes")


def test_emptied_bucket_returns_no_stale_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(2):
        with warehouse.release() as release:
            release.write("t", ids(spark, 1, 2), ID_BUCKETING)
    with warehouse.release() as release:
        release.rewrite(
            "t", ids(spark, 1).limit(0), ID_BUCKETING.touched_by(ids(spark, 1))
        )
    assert values(warehouse["t"]) == ["200"]
    assert warehouse.row_counts() == {"t": 1}


def test_rewrite_rejects_rows_outside_target_buckets(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.release() as release:
        release.write("t", ids(spark, 1, 2), ID_BUCKETING)
    with pytest.raises(
        Exception, match="outside the buckets"
    ), warehouse.release() as release:
        release.rewrite("t", ids(spark, 2), ID_BUCKETING.touched_by(ids(spark, 1)))
    assert values(warehouse["t"]) == ["100", "200"]


def test_compaction_merges_appended_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for base_id in (1, 2, 3):
        with warehouse.release() as release:
            release.append("t", ids(spark, base_id))
    assert warehouse.recorded_counts() == {"t": 3}
    warehouse.compact()
    assert values(warehouse["t"]) == ["100", "200", "300"]
    assert len(warehouse.layouts["t"].copies) == 1


def test_reader_keeps_its_snapshot_and_never_sees_failed_release(spark, tmp_path):
    writer = Warehouse(spark, tmp_path)
    for base_id in (1, 2):
        reader = Warehouse(spark, tmp_path)
        with writer.release() as release:
            release.write("a", ids(spark, base_id))
    snapshot_df = reader["a"]
    with pytest.raises(KeyboardInterrupt), writer.release() as release:
        release.write("a", ids(spark, 3))
        raise KeyboardInterrupt
    assert values(snapshot_df) == values(reader["a"]) == ["100"]

    with writer.release() as release:
        release.write("a", ids(spark, 4))
    assert values(spark.read.parquet(f"{tmp_path}/{writer.build}/a"), "id") == [
        "200",
        "400",
    ]


def test_files_from_another_process_are_reported_but_not_deleted(
    spark, tmp_path, monkeypatch, caplog
):
    for name in ("old", "new"):
        monkeypatch.setattr(OwnedEntries, "_by_place", {})
        warehouse = Warehouse(spark, tmp_path / "tables")
        with warehouse.release(keep_others=False) as release:
            release.write(name, ids(spark, 1))
        exports.export_tables(warehouse, f"{tmp_path}/export")
    (old_table_dir,) = tmp_path.glob("tables/build-*/old")
    assert warehouse.leftovers() == [
        f"{tmp_path}/tables/_releases/{1:010}.json",
        str(old_table_dir.parent),
    ]
    assert "csv/old" in caplog.text and (tmp_path / "export/csv/old").exists()
    assert exports.count_exported_rows(spark, f"{tmp_path}/export", "parquet") == {
        "new": 1
    }


def test_compaction_increases_bucket_count_as_table_grows(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, tmp_path)
    updates_df = ids(spark, 1)
    with warehouse.release() as release:
        release.write(
            "t", spark.range(20_000).selectExpr("string(id) AS id"), Bucketing("id", 1)
        )
    monkeypatch.setattr(layout, "BUCKET_BYTES", 10_000)
    warehouse.compact()
    for _ in range(2):
        before = warehouse.layouts["t"].copies
        with warehouse.release() as release:
            Upsert(release, updates_df).replace("t", updates_df)
    assert (
        len(before) > 4
        and len(warehouse.layouts["t"].copies.items() - before.items()) == 1
    )
    assert warehouse.row_counts() == warehouse.recorded_counts() == {"t": 20_000}


def test_row_counts_recorded_on_write_detect_missing_file(spark, tmp_path):
    with Warehouse(spark, tmp_path).release() as release:
        release.write("t", ids(spark, 1, 2, 3), ID_BUCKETING)
        release.write("none", ids(spark).limit(0))
        release.write("no_buckets", ids(spark), ID_BUCKETING)
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.damaged() == {}
    (bucket,) = ID_BUCKETING.touched_by(ids(spark, 1))
    for file in tmp_path.glob(f"*/t/*/table_part={bucket}/*.parquet"):
        file.unlink()
    assert warehouse.recorded_counts() == {"t": 3, "none": 0, "no_buckets": 0}
    assert warehouse.damaged() == {"t": (3, 2)}


def test_exports_round_trip_in_both_formats(spark, make, tmp_path):
    # Synthetic strings that cover CSV edge cases.
    texts = [None, "", " ", " a ", '"', '""', 'a,"b"', "a\nb", "a\r\nb\r", "\\"]
    texts += [
        "#",
        "null",
        "é\t🏏",
        "\x00",
        "a\x00b",
        "\ufeff",
        "\u2028",
        "\\N",
        "x" * 70_000,
    ]
    claims_df = make(
        "record_claims",
        *({"claim_id": i, "board": text} for i, text in enumerate(texts)),
    )
    event = {"extras": {"wides": 1}, "bowled_at": NOON.replace(microsecond=7)}
    tables = {
        "claims": claims_df.select("board", "claim_id", "holder"),
        "players": make(
            "players", {"player_id": "1", "aliases": texts}, {"player_id": "2"}
        ),
        "feed": make("ball_feed", event),
        "none": make("innings"),
    }
    exports.export_tables(tables, str(tmp_path))
    for file_format in exports.FORMATS:
        exported = exports.read_export(spark, str(tmp_path), file_format)
        for name, df in tables.items():
            assert (exported[name].dtypes, values(exported[name])) == (
                df.dtypes,
                values(df),
            )
        row_counts = exports.count_exported_rows(spark, str(tmp_path), file_format)
        assert row_counts == {"claims": len(texts), "players": 2, "feed": 1, "none": 0}
    dialect = {"quotechar": '"', "escapechar": '"', "allow_quoted_nulls": False}
    duckdb_claims = duckdb.read_csv(f"{tmp_path}/csv/claims/*.csv", **dialect)
    assert [row[0] for row in duckdb_claims.order("claim_id").fetchall()] == texts


def test_export_replaces_previous_export_and_incomplete_export_is_rejected(
    spark, tmp_path
):
    exports.export_tables({"t": ids(spark, 1, 2), "gone": ids(spark, 1)}, str(tmp_path))
    exports.export_tables({"t": ids(spark, 3)}, str(tmp_path))
    assert [path.name for path in tmp_path.glob("*/*")] == ["t", "t"]
    assert values(exports.read_export(spark, str(tmp_path), "csv")["t"]) == ["300"]
    failing_df = spark.range(1).selectExpr("string(raise_error('disk full')) AS id")
    with pytest.raises(Exception, match="disk full"):
        exports.export_tables({"t": failing_df}, str(tmp_path))
    with pytest.raises(IncompleteExportError):
        exports.read_export(spark, str(tmp_path), "csv")


def test_export_never_overwrites_files_from_another_process(
    spark, tmp_path, monkeypatch
):
    def read_exported_values() -> list:
        return [
            values(exports.read_export(spark, path, fmt)["t"])
            for fmt in exports.FORMATS
        ]

    path = str(tmp_path)
    exports.export_tables({"t": ids(spark, 1)}, path)
    other_process_files = {file: file.read_bytes() for file in tmp_path.glob("*/t/*")}
    monkeypatch.setattr(OwnedEntries, "_by_place", {})

    failing_df = spark.range(1).selectExpr("string(raise_error('disk full')) AS id")
    with pytest.raises(Exception, match="disk full"):
        exports.export_tables({"t": failing_df}, path)
    assert read_exported_values() == [["100"]] * 2

    for base_id in (2, 3):
        exports.export_tables({"t": ids(spark, base_id)}, path)
        assert read_exported_values() == [[f"{base_id}00"]] * 2
    (edition_dir,) = tmp_path.glob("edition-*")
    assert exports.get_table_folders(spark, path, "csv") == {
        "t": f"{edition_dir}/csv/t"
    }
    assert exports.leftovers(spark, path) == [f"{path}/csv/t", f"{path}/parquet/t"]
    assert (
        other_process_files
        == {file: file.read_bytes() for file in tmp_path.glob("*/t/*")}
        != {}
    )
