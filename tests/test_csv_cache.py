"""Tests for the CSV cache, which stores one file per stock code."""

from contextlib import nullcontext

import pytest
from pyspark.errors import PythonException

from barscreen.operators.signals import screen_history
from barscreen.schemas import CACHE_FILES, HISTORY
from barscreen.sources.csv_cache import HEADER, load_cache, save_cache
from barscreen.sources.files import write_files
from tests.builders import bar, day, read_files, create_df
from tests.compare import assert_same_rows
from tests.stages import stages_run


@pytest.fixture
def untidy_cache(tmp_path):
    def make_row(day_num: int, j: object, price: int = 1) -> str:
        return f"{day(day_num)},{price},1,1,1,1,1,1,1,1,{j}"

    # Deliberately malformed synthetic files. The last two names decode to the same stock code.
    files = {
        "unordered": [HEADER, make_row(3, 15), make_row(2, 10), make_row(1, 99)],
        "repeated": [
            HEADER,
            make_row(1, 0),
            make_row(2, 95),
            make_row(3, 0),
            make_row(3, 90),
            make_row(3, 90),
        ],
        "torn": [
            HEADER,
            make_row(1, 5),
            "",
            f" {make_row(2, 6)}",
            "2024-02-30,1",
            ",1",
            "2025-0",
        ],
        "no j": [HEADER, make_row(1, 5), make_row(2, 6), make_row(3, "nan")],
        "no header": [make_row(9, 50), make_row(1, 5), make_row(2, 6)],
        "single": [HEADER, make_row(1, 5), "torn"],
        "header": [HEADER],
        "empty": [],
        "a:b": [HEADER, make_row(1, 50), make_row(3, 12, price=2)],
        "a%3Ab": [HEADER, make_row(2, 11), make_row(3, 70)],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_bytes("\r\n".join(lines).encode())
    return tmp_path


def test_save_writes_header_and_rows_in_date_order(spark, tmp_path):
    rows = [bar(2, code="000001", k=1.5, d=2.5, j=-0.5), bar(1, code="000001")]
    save_cache(create_df(spark, rows, HISTORY), tmp_path / "new folder")
    assert read_files(tmp_path) == {
        tmp_path
        / "new folder"
        / "000001.csv": (
            b"date,open,high,low,close,volume,amount,turnover,K,D,J\n"
            b"2024-01-01,10.0,11.0,9.0,10.0,1.0,1.0,1.0,,,\n"
            b"2024-01-02,10.0,11.0,9.0,10.0,1.0,1.0,1.0,1.5,2.5,-0.5\n"
        )
    }


def test_numbers_and_codes_round_trip_exactly(spark, tmp_path):
    amounts = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -2e23,
        123456789012345.67,
        None,
    ]
    codes = [
        "000001",
        "1",
        "",
        "../up",
        "a:b",
        "%2F",
        "%252F",
        "%",
        "_x",
        "a\0b",
        "a\nb",
        "招+商 #?",
    ]
    rows = [
        bar(i, code=code, amount=amount)
        for code in codes
        for i, amount in enumerate(amounts)
    ]
    history = create_df(spark, rows, HISTORY)
    save_cache(history, tmp_path)
    assert len(list(tmp_path.iterdir())) == len(codes)
    assert_same_rows(load_cache(spark, tmp_path), history, 0)


def test_save_overwrites_only_files_for_input_codes(spark, tmp_path):
    save_cache(
        create_df(spark, [bar(1, code="a"), bar(1, code="b")], HISTORY), tmp_path
    )
    save_cache(create_df(spark, [bar(2, code="a")], HISTORY), tmp_path)
    expected = create_df(spark, [bar(2, code="a"), bar(1, code="b")], HISTORY)
    assert_same_rows(load_cache(spark, tmp_path), expected)


def test_screening_last_two_days_matches_full_history(spark, untidy_cache):
    recent = load_cache(spark, untidy_cache, last_days=2)
    assert_same_rows(
        recent.filter("code = 'unordered'").select("date"), [(day(2),), (day(3),)]
    )
    for history in (recent, load_cache(spark, untidy_cache)):
        assert_same_rows(
            screen_history(history).drop("line"),
            [
                ("unordered", day(3), "BUY", 15.0, 10.0),
                ("repeated", day(3), "SELL", 90.0, 95.0),
                ("torn", day(2), "BUY", 6.0, 5.0),
                ("no header", day(2), "BUY", 6.0, 5.0),
                ("a:b", day(3), "BUY", 12.0, 11.0),
            ],
        )
    assert load_cache(spark, untidy_cache / "missing", last_days=2).isEmpty()


def test_load_keeps_last_valid_row_per_date_in_malformed_files(spark, untidy_cache):
    expected = {
        "unordered": {1: 99, 2: 10, 3: 15},
        "repeated": {1: 0, 2: 95, 3: 90},
        "torn": {1: 5, 2: 6},
        "no j": {1: 5, 2: 6, 3: None},
        "no header": {1: 5, 2: 6},
        "single": {1: 5},
        "a:b": {1: 50, 2: 11, 3: 12},
    }
    assert_same_rows(
        load_cache(spark, untidy_cache).select("code", "date", "j"),
        [
            (code, day(day_num), j)
            for code, bars in expected.items()
            for day_num, j in bars.items()
        ],
    )


def test_small_files_are_coalesced_into_fewer_read_tasks(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "8m")
    num_files = 16 * spark.sparkContext.defaultParallelism
    for code in range(num_files):
        (tmp_path / f"{code}.csv").write_text(f"{HEADER}\n{day(1)},1,1,1,1\n")
    history = load_cache(spark, tmp_path)
    with stages_run(spark) as task_counts:
        assert len(history.collect()) == num_files
    assert num_files / 8 <= max(task_counts) <= num_files / 4


@pytest.mark.parametrize("folder", ["missing", "."])
def test_missing_or_empty_folder_loads_as_empty_history(spark, tmp_path, folder):
    history = load_cache(spark, tmp_path / folder)
    assert history.dtypes == create_df(spark, [], HISTORY).dtypes
    assert history.isEmpty()


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files = create_df(spark, [{"file_name": "../out.csv", "content": "x"}], CACHE_FILES)
    with pytest.raises(PythonException, match="inside the folder"):
        write_files(files, tmp_path / "cache")
    assert read_files(tmp_path) == {}


def test_write_files_preserves_content_regardless_of_extension(spark, tmp_path):
    contents = {"a.csv.gz": "停牌\r\n", "empty.csv": ""}
    rows = [{"file_name": name, "content": text} for name, text in contents.items()]
    write_files(create_df(spark, rows, CACHE_FILES), tmp_path)
    assert read_files(tmp_path) == {
        tmp_path / name: text.encode() for name, text in contents.items()
    }


def test_cluster_writes_to_local_path_require_shared_filesystem(
    spark, tmp_path, monkeypatch
):
    history = create_df(spark, [bar(1, code="a")], HISTORY)
    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="executors share"
    ):
        missing_marker = nullcontext(str(tmp_path / "on another machine"))
        patch.setattr(
            "barscreen.sources.files._witness_file", lambda *_: missing_marker
        )
        save_cache(history, tmp_path)
    assert read_files(tmp_path) == {}
    monkeypatch.setattr("barscreen.sources.files.is_single_machine", lambda _: False)
    save_cache(history, tmp_path)
    assert list(read_files(tmp_path)) == [tmp_path / "a.csv"]
