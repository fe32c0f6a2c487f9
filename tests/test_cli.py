"""Tests for the command-line interface."""

import pytest

from barscreen.cli import main
from barscreen.sources.versions import history_store, read_published
from tests.builders import (
    DIP_PRICES,
    PEAK_PRICES,
    at,
    deliveries,
    listing_rows,
    series,
    write_tables,
)
from tests.compare import assert_same_rows

AS_OF = "--as-of 2024-01-12T16:00"
BUY_LINE = "股票代码：600000，信号类型：BUY，2024-01-12 J值触底回升：4.78"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path / name`` and returns the output."""
    feed = deliveries(
        series(DIP_PRICES, symbol="sh600000") + series(PEAK_PRICES, symbol="sz000001")
    )
    rules = [{"rule_id": 1, "watcher_id": 1, "code": "000001", "created_at": at(1)}]
    listings = listing_rows(["600000"], ["000001"])
    write_tables(tmp_path / "tables", bar_feed=feed, watch_rules=rules, **listings)

    def run_command(command: str, status: int = 0) -> str:
        argv = [
            str(tmp_path / arg[1:]) if arg[0] == "@" else arg for arg in command.split()
        ]
        assert main(argv) == status
        return "".join(capsys.readouterr())

    return run_command


def test_screened_store_round_trips_through_csv(spark, tmp_path, run):
    assert BUY_LINE in run(f"screen --tables @tables --store @a --report @r {AS_OF}")
    run("export-csv --store @a --cache @cache")
    run("import-csv --cache @cache --store @b")
    assert_same_rows(
        *(history_store(spark, tmp_path / name).read() for name in "ab"), 0
    )
    assert "version=00000001" in run("compact --store @b")
    assert BUY_LINE in run("report --store @b --report @r")
    assert BUY_LINE not in run("report --store @b --report @r --oversold 4")
    assert "2024-01-12" in run("show --store @b --code 000001 --rows 1")


def test_creates_screens_and_audits_csv_cache(tmp_path, run):
    output = run(f"screen-csv --tables @tables --cache @cache --report @r {AS_OF}")
    assert BUY_LINE in output
    assert {path.name for path in (tmp_path / "cache").iterdir()} == {
        "600000.csv",
        "000001.csv",
    }

    # Simulate a truncated file.
    (tmp_path / "cache" / "000001.csv").write_text("date,open\n2024-0")
    audit_output = run("audit-csv --cache @cache")
    assert "000001.csv" in audit_output and "600000.csv" not in audit_output


def test_maintenance_commands_run_in_sequence(run):
    run("import-saved --tables @tables --store @a")
    assert "inserted|24" in run("merge-feed --tables @tables --store @a")
    run("recompute --store @a")
    assert "600000" not in run(f"backfill-restated --tables @tables --store @a {AS_OF}")
    assert "skipped" in run(
        f"update-symbol --tables @tables --store @a --code 600000 {AS_OF}"
    )
    assert "skipped" in run(f"extend --tables @tables --store @a {AS_OF}")
    assert BUY_LINE in run("report --store @a --report @r")


def test_runs_query_by_name(spark, tmp_path, run):
    run("query kdj_daily --tables @tables --output @out")
    assert read_published(spark, tmp_path / "out").count() == 24


def test_streaming_commands_process_inbox_files(tmp_path, run):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/1.parquet").write_bytes(
        (tmp_path / "tables/bar_feed.parquet").read_bytes()
    )
    assert "BUY" in run("stream board --inbox @inbox --folder @job")
    assert "SELL" in run("notify --tables @tables --inbox @inbox --folder @watchers")


def test_refresh_fails_on_empty_listing(tmp_path, run):
    write_tables(tmp_path / "empty")
    assert "is empty" in run(f"refresh --tables @empty --store @a {AS_OF}", status=1)
    assert not (tmp_path / "a").exists()


def test_missing_store_fails_without_writing_report(tmp_path, run):
    assert "no store" in run("report --store @typo --report @r", status=1)
    assert not (tmp_path / "r").exists()


@pytest.mark.parametrize(
    "option",
    [
        "--as-of today",
        "--as-of 2024-01-12T16:00Z",
        "-n 0",
        "--instalments 0",
        "--client no:such",
    ],
)
def test_rejects_invalid_options(run, option):
    with pytest.raises(SystemExit, match="2"):
        run(f"refresh --tables @tables --store @a {AS_OF} {option}")
