import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from pitchledger.session import temporary_settings
from pitchledger.sources.catalog import FIXTURE_ROWS, RAW_FIXTURES
from pitchledger.sources.folders import Folder
from pitchledger.sources.journal import Journal
from pitchledger.sources.snapshots import read_snapshots, write_snapshots
from pitchledger.sources.tables import BUCKET_BYTES_CONF_KEY, KeyedTable, Table
from pitchledger.sources.workspace import materialize, scratch_space, get_shared_dir
from tests.builders import parse_utc, fixture_archive_row, collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value bigint"


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA).coalesce(1)


def files(spark, contents):
    return spark.createDataFrame(
        list(contents.items()), "file_path string, raw_data string"
    )


def test_failed_replace_leaves_table_unchanged(spark, out_dir):
    Table(spark, out_dir).replace(pairs(spark, ("a", 1)))
    failing_df = pairs(spark, ("b", 0)).withColumn("value", 1 / col("value"))
    with pytest.raises(PySparkException):
        Table(spark, out_dir).replace(failing_df)
    assert collect_sorted_rows(Table(spark, out_dir).read()) == [("a", 1)]
    Table(spark, out_dir).replace(pairs(spark, ("c", 3)))
    assert collect_sorted_rows(Table(spark, out_dir).read()) == [("c", 3)]


def test_append_is_idempotent_per_version(spark, out_dir):
    table = Table(spark, out_dir, KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for version, key in ((0, "a"), (1, "b"), (1, "b")):
        table.append(pairs(spark, (key, version)), version)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("b", 1)]
    assert collect_sorted_rows(table.read(before=1)) == [("a", 0)]


def test_reading_missing_table_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        Table(spark, out_dir).read()


def test_upsert_replaces_and_deletes_all_rows_per_key_across_compaction(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["key"], compact_after=2)
    table.replace(pairs(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5)))
    table.upsert(pairs(spark, ("a", 6), (None, 7), (None, 7)))
    table.upsert(pairs(spark, ("c", 8)), remove=pairs(spark, ("b", 0)))
    rows_before_last_upsert = [("", 5), ("a", 6), ("c", 8), (None, 7), (None, 7)]
    assert collect_sorted_rows(table.read()) == rows_before_last_upsert

    table.upsert(pairs(spark, ("b", 9)), remove=pairs(spark, (None, 0)))
    reopened = KeyedTable(spark, out_dir, ["key"])
    assert collect_sorted_rows(reopened.read()) == [
        ("", 5),
        ("a", 6),
        ("b", 9),
        ("c", 8),
    ]
    assert collect_sorted_rows(reopened.read(before=3)) == rows_before_last_upsert
    assert len(reopened.superseded_folders()) == 3


def test_small_upserts_skip_base_rewrite_and_lookups_prune_buckets(spark, out_dir):
    table = KeyedTable(
        spark, out_dir, ["key"], KEY_VALUE_SCHEMA, compact_after=3, cluster_by=["key"]
    )
    with temporary_settings(spark, {BUCKET_BYTES_CONF_KEY: "40000"}):
        table.upsert(spark.range(30_000).selectExpr("string(id) as key", "id as value"))
        table.upsert(pairs(spark, ("7", -7)), remove=pairs(spark, ("8", 0)))
        base_dir = table.current_folders()[0]
        for value in range(4):
            table.upsert(pairs(spark, ("new", value)))
    assert table.current_folders()[0] == base_dir and len(table.current_folders()) <= 4
    changed_df = table.read().filter("key in ('7', '8', '9', 'new')")
    assert (
        collect_sorted_rows(changed_df) == [("7", -7), ("9", 9), ("new", 3)]
        and table.read().count() == 30_000
    )

    # Corrupt all other buckets to verify that the lookup reads only the key's bucket.
    [key_bucket] = (
        spark.read.parquet(base_dir).filter("key = '9'").select("_bucket").first()
    )
    other_files = [
        f
        for f in Path(base_dir).glob("*/*.parquet")
        if f.parent.name != f"_bucket={key_bucket}"
    ]
    for file in other_files:
        file.write_text("damaged for the test")
    lookup_keys_df = pairs(spark, ("9", 0)).select("key")
    assert len(other_files) >= 7 and collect_sorted_rows(
        table.read_matching(lookup_keys_df)
    ) == [("9", 9)]


def test_journal_finds_last_record_without_scanning_history(
    spark, out_dir, monkeypatch
):
    writer = Journal(spark, out_dir)
    for number in range(300):
        writer.add(number)
        assert number > 20 or Journal(spark, out_dir).last() == number
    calls, original_holds = [], Folder.holds
    monkeypatch.setattr(
        Folder, "holds", lambda *args: calls.append(args) or original_holds(*args)
    )
    assert Journal(spark, out_dir).last() == 299 and len(calls) < 20


def test_arbitrary_snapshot_paths_stay_under_root_and_round_trip(spark, tmp_path):
    regular_path = (
        "raw/standings/20241001T050709Z_standings_övre_serien_season_2024.json"
    )
    edge_case_paths = [
        "../up.json",
        "/abs",
        "a//b/",
        "_hidden/.x",
        "1:1 +%41 [a]*~/~",
        "k=v/x",
        "é" * 300,
    ]
    edge_case_paths += ["not_compressed.json.gz", "a.json._COPYING_"]
    contents = {
        path: f'{{\n"path": "{path}"\r\n}}' for path in (regular_path, *edge_case_paths)
    }
    root = tmp_path / "the root é"
    assert write_snapshots(files(spark, contents), str(root)) == len(contents)

    assert [path.name for path in tmp_path.iterdir()] == [root.name]
    assert (root / regular_path).read_bytes() == contents[regular_path].encode()
    snapshots_df = read_snapshots(spark, str(root), [""])
    assert dict(collect_sorted_rows(snapshots_df, "file_path", "raw_data")) == contents


def test_existing_snapshot_is_not_overwritten(spark, out_dir):
    write_snapshots(files(spark, {"a.json": "first"}), out_dir)
    assert (
        write_snapshots(files(spark, {"a.json": "second", "b.json": "new"}), out_dir)
        == 1
    )
    assert Path(out_dir, "a.json").read_text() == "first"


def test_raw_source_reads_from_snapshot_directories(spark, out_dir):
    contents = {
        f"raw/{name}/a.json": "{}"
        for name in ("fixtures", "fixtures_completed", "leagues")
    }
    write_snapshots(files(spark, contents), out_dir)
    df = RAW_FIXTURES.read(spark, out_dir)
    assert df.dtypes == spark.createDataFrame([], RAW_FIXTURES.schema).dtypes
    assert collect_sorted_rows(df, "file_path") == [
        (path,) for path in contents if "fixtures" in path
    ]


def test_landed_at_uses_filename_timestamp_and_falls_back_to_mtime(spark, out_dir):
    write_snapshots(
        files(spark, {"a/20240917T050709Z_x.json": "{}", "a/b.json": "{}"}), out_dir
    )
    [(filename_time,), (fallback_time,)] = collect_sorted_rows(
        read_snapshots(spark, out_dir, ["a"]), "landed_at"
    )
    assert filename_time == parse_utc("2024-09-17 05:07:09")
    mtime = Path(out_dir, "a/b.json").stat().st_mtime
    assert fallback_time.timestamp() == pytest.approx(mtime, abs=1)


def test_source_reads_from_catalog_table(spark, deliver):
    expected_df = FIXTURE_ROWS.read(
        spark, deliver(fixture_rows=[fixture_archive_row(5, 1, 2)])
    )
    spark.sql("CREATE DATABASE polled")
    stored_df = expected_df.withColumns(
        {"fixture_id": col("fixture_id").cast("int"), "note": lit("x")}
    )
    stored_df.write.saveAsTable("polled.fixture_rows")
    actual_df = FIXTURE_ROWS.read(spark, "catalog:polled")
    assert (actual_df.dtypes, collect_sorted_rows(actual_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )


def test_materialize_keeps_size_estimate_realistic_across_iterations(spark, capsys):
    state_df = spark.range(3)
    for _ in range(4):
        state_df = materialize(state_df.join(state_df, "id").join(state_df, "id"))
    state_df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)\)", capsys.readouterr().out)


def input_files_exist(df):
    return all(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_scratch_space_removes_only_its_own_tables(spark):
    earlier_df = materialize(spark.range(1))
    with scratch_space(spark):
        with scratch_space(spark):
            inner_df = materialize(spark.range(2))
        outer_df = materialize(spark.range(3))
        assert input_files_exist(outer_df) and not input_files_exist(inner_df)
    later_df = materialize(spark.range(4))
    assert (
        input_files_exist(earlier_df)
        and input_files_exist(later_df)
        and not input_files_exist(outer_df)
    )


def test_scratch_space_is_cleaned_up_on_failure(spark):
    shared_dir = Folder(spark, get_shared_dir(spark))
    children_before = set(shared_dir.children())
    with pytest.raises(PySparkException), scratch_space(spark):
        materialize(
            materialize(spark.range(1)).selectExpr("id + raise_error('stop') as id")
        )
    assert set(shared_dir.children()) <= children_before


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_stub_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_dir(make_stub_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session({}))
