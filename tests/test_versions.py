"""Tests for append-only versioned tables and published results."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from barscreen.schemas import HISTORY, LONG, TEXT, schema_of
from barscreen.sources import versions
from barscreen.sources.versions import (
    KeyedTable,
    history_store,
    publish,
    read_published,
)
from tests.builders import bar, day, read_files, create_df
from tests.compare import assert_same_rows

KEY_VALUE_SCHEMA = schema_of(key=TEXT, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda **rows: create_df(
        spark, [{"key": k, "value": v} for k, v in rows.items()], KEY_VALUE_SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "a table[2025]{*?}", KEY_VALUE_SCHEMA, ["key"])


def test_missing_directory_reads_as_empty_table(table):
    assert table.read().dtypes == [("key", "string"), ("value", "bigint")]
    assert table.read().isEmpty()


def test_upsert_keeps_latest_value_per_key_even_if_null(table, pairs):
    table.replace(pairs(a=1, b=1, c=1))
    table.upsert(pairs(b=9, c=9, d=9))
    table.upsert(pairs(c=None, d=3))
    assert_same_rows(table.read(), pairs(a=1, b=9, c=None, d=3))


def test_read_snapshot_is_isolated_from_later_writes(table, pairs):
    table.replace(pairs(a=1))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("key", lit("b")))
    assert_same_rows(snapshot_df, pairs(a=1))
    assert_same_rows(table.read(), pairs(b=1))


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.replace(pairs(a=1))
    failing_df = table.read().withColumn("value", raise_error("key").cast("long"))
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    table.upsert(pairs(b=2))
    assert_same_rows(table.read(), pairs(a=1, b=2))


def test_read_ignores_versions_without_success_marker(table, pairs):
    table.replace(pairs(a=1))
    writer = pairs(a=2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(
        f"{table.versions.uri}/era=000000/version=00000002-00000000-2-changes"
    )
    assert_same_rows(table.read(), pairs(a=1))


def test_compaction_limits_live_versions_without_deleting_files(
    spark, tmp_path, monkeypatch, pairs
):
    monkeypatch.setattr(versions, "_VERSIONS_PER_ERA", 4)
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], most_versions=3)
    expected = {f"key {i}": i for i in range(3000)}
    table.upsert(pairs(**expected).coalesce(1))
    (base_version,), initial_files = table.versions.live(), read_files(tmp_path)
    for i in range(7):
        table.upsert(pairs(**(changes := {"key 0": -i, f"new {i}": i})))
        expected |= changes
        assert (
            table.versions.live()[0] == base_version and len(table.versions.live()) <= 3
        )
    assert_same_rows(table.read(), pairs(**expected))

    table.compact()
    assert (
        len(table.versions.live()) == 1
        and base_version.path in table.versions.superseded()
    )
    assert_same_rows(table.read(), pairs(**expected))
    assert initial_files.items() <= read_files(tmp_path).items()


def test_changes_as_large_as_base_trigger_full_compaction(spark, tmp_path, pairs):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], most_versions=2)
    table.replace(pairs(gone=0))
    table.replace(pairs(a=0))
    table.upsert(pairs(a=1))
    table.upsert(pairs(b=2))
    assert len(table.versions.live()) == 1
    assert_same_rows(table.read(), pairs(a=1, b=2))


def test_lookup_reads_only_matching_bucket_of_each_version(spark, tmp_path, configure):
    store = history_store(spark, tmp_path)
    codes = [f"6000{i:02d}" for i in range(40)]
    store.replace(
        create_df(spark, [bar(1, code=code) for code in codes], HISTORY).coalesce(1)
    )
    configure("spark.sql.shuffle.partitions", 5)
    store.upsert(
        create_df(spark, [bar(2, code=code) for code in codes], HISTORY).coalesce(1)
    )
    files = list(tmp_path.rglob("*.parquet"))
    other_files = [
        f for f in files if "600007" not in pq.ParquetFile(f).read()["code"].to_pylist()
    ]
    # Corrupt the other buckets' files so the lookup fails if it reads them.
    for path in other_files:
        path.write_bytes(b"no Parquet")
    assert (len(files), len(other_files)) == (13, 11)
    assert_same_rows(store.lookup("600007").select("date"), [(day(1),), (day(2),)])


def test_large_changes_are_merged_with_recent_bars_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "_SMALL_CHANGES_BYTES", 0)
    store = history_store(spark, tmp_path)
    rows = {
        (code, day_num): bar(day_num, code=code)
        for code in "ab"
        for day_num in (1, 2, 3)
    }
    changes = {("a", day_num): bar(day_num, code="a", close=99) for day_num in (2, 4)}
    store.replace(create_df(spark, rows.values(), HISTORY))
    store.upsert(create_df(spark, changes.values(), HISTORY))
    assert_same_rows(store.read(), create_df(spark, (rows | changes).values(), HISTORY))


@pytest.mark.parametrize("untouched_bars", [1, 5000], ids=["small base", "large base"])
def test_merge_result_is_independent_of_base_size(spark, tmp_path, untouched_bars):
    untouched_rows = [
        bar(day_num, code="z", j=day_num) for day_num in range(untouched_bars)
    ]
    null_key_rows = {
        j: [bar(1, code=None, j=j), bar(1, code="a", date=None, j=j)] for j in (1, 2, 3)
    }
    inserted_bar = bar(2, code="a", j=2)
    updated_bar = bar(1, code="a", j=None)
    store = history_store(spark, tmp_path)
    store.replace(
        create_df(
            spark, [*untouched_rows, *null_key_rows[1], bar(1, code="a", j=9)], HISTORY
        )
    )
    for rows in (
        [*null_key_rows[2], bar(1, code="a", j=8), inserted_bar],
        [],
        [*null_key_rows[3], updated_bar],
    ):
        store.upsert(create_df(spark, rows, HISTORY))
    expected_df = create_df(
        spark,
        [
            *untouched_rows,
            *null_key_rows[1],
            *null_key_rows[3],
            inserted_bar,
            updated_bar,
        ],
        HISTORY,
    )
    assert_same_rows(store.read(), expected_df)
    assert_same_rows(store.read(values=["j"]), expected_df.select("code", "date", "j"))


def test_read_published_returns_latest_result(spark, tmp_path, pairs):
    with pytest.raises(FileNotFoundError):
        read_published(spark, tmp_path)
    publish(pairs(a=1), tmp_path)
    publish(pairs(b=2), tmp_path)
    assert_same_rows(read_published(spark, tmp_path), pairs(b=2))


def test_legacy_layout_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "version=00000001-00000000-full").mkdir()
    with pytest.raises(ValueError, match="layout"):
        history_store(spark, tmp_path)
