"""Offline CSV cache of the bar history: a folder with one ``{code}.csv`` per code.

Files may be hand-edited or truncated by crashes, so parsing is permissive: lines without a valid
date are dropped, and non-numeric values become null. Each file holds one code's series and is
read as a single row to preserve exact line numbers; files are distributed across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    trim,
    url_decode,
    when,
)

from barscreen.functions.values import finite_columns
from barscreen.operators.dedupe import latest_per_key
from barscreen.operators.series import CODE_KEYS, pack_series
from barscreen.schemas import (
    BAR_VALUES,
    CACHE_FILES,
    DATE,
    HISTORY_KEY,
    KDJ_LINES,
    double_fields,
    schema_of,
)
from barscreen.sources.files import HadoopFolder, escape_glob, read_files, write_files
from barscreen.sources.versions import empty_dataframe

# CSV file layout. Fields are parsed by position, and K, D and J are optional.
SUFFIX = ".csv"
HEADER = "date,open,high,low,close,volume,amount,turnover,K,D,J"
_NUMERIC_COLUMNS = (*BAR_VALUES, *KDJ_LINES)
LINE_SCHEMA = schema_of(date=DATE, **double_fields(*_NUMERIC_COLUMNS))
# Approximate size of a file with a line for every trading day since the exchanges opened.
_FULL_FILE_BYTES = 1 << 20

_DATE_FIELD_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"
_MIN_DATE = "0001-01-01"
# Spark's cast alone would accept values such as "1d", "0x1p3" and "inf" as numbers.
_NON_NUMERIC_FIELD_PATTERN = r",[-+.0-9eE ]*+[^,]+"

# Percent-encodings for characters that Hadoop does not allow in file names. A percent sign is
# escaped only where it would otherwise be read as an escape sequence.
_ESCAPES = {"/": "%2F", ":": "%3A", "\0": "%00"}
_AMBIGUOUS_PERCENT = "%(?=25|2F|3A|00)"
_ESCAPED_PERCENT = "%25(?=25|2F|3A|00)"


def load_cache(
    spark: SparkSession, folder: str, last_days: int | None = None
) -> DataFrame:
    """Load the history from a CSV folder via :func:`parse_cache`. A missing folder yields no rows."""
    files = read_cache_files(spark, folder).coalesce(
        _estimate_read_tasks(spark, folder)
    )
    return parse_cache(files, last_days)


def save_cache(history: DataFrame, folder: str) -> None:
    """Write one date-sorted file per code in ``history``, leaving other codes' files unchanged."""
    fields = [coalesce(col(name).cast("string"), lit("")) for name in LINE_SCHEMA.names]
    lines = history.repartition("code").withColumn("line", concat_ws(",", *fields))
    files = pack_series(lines, CODE_KEYS, ["line"]).select(
        code_to_file_name(col("code")).alias("file_name"),
        concat_ws("\n", lit(HEADER), "bars.line", lit("")).alias("content"),
    )
    write_files(files, folder)


def read_cache_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's non-empty CSV files as ``file_name, content`` rows."""
    source = HadoopFolder(spark, folder)
    if not source.exists():
        return empty_dataframe(spark, CACHE_FILES)
    # Spark reports URI-encoded names. Escape literal plus signs so they are not decoded as spaces.
    name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    files = (
        spark.read.schema("content string")
        .text(escape_glob(source.uri), wholetext=True, pathGlobFilter=f"*{SUFFIX}")
        .filter(~col("_metadata.file_name").contains(":"))
        .select(name.alias("file_name"), "content")
    )
    if not source.has("{[._]*,*:*}"):
        return files
    return files.unionByName(read_files(spark, folder, _needs_custom_reader))


def parse_cache(files: DataFrame, last_days: int | None = None) -> DataFrame:
    """Parse ``file_name, content`` rows into bars, keeping the last valid line per code and date.

    If ``last_days`` is set, keep only that many of each file's most recent dates, regardless of
    line order. Other lines are filtered out before numeric parsing and before any shuffle.
    """
    file_lines = _split_file_lines(files).withColumn(
        "code", file_name_to_code(col("file_name"))
    )
    date_filter = isnotnull("date")
    if last_days is not None:
        dates = sort_array(
            array_distinct(transform("lines", _parse_line_date)), asc=False
        )
        cutoff_date = coalesce(get(dates, last_days - 1), lit(_MIN_DATE).cast(DATE))
        file_lines = file_lines.withColumn("since", cutoff_date)
        date_filter = col("date") >= col("since")
    # Duplicate dates are rare, so repartition before deduplicating to avoid a map-side sort.
    valid_lines = _parse_lines(file_lines).filter(date_filter).repartition(*HISTORY_KEY)
    return latest_per_key(valid_lines, HISTORY_KEY, ["line_no"], _NUMERIC_COLUMNS)


def bad_lines(files: DataFrame) -> DataFrame:
    """Return ``file_name, line_no, line`` for malformed lines dropped on load; the header is line 1."""
    malformed_lines = _parse_lines(_split_file_lines(files)).filter(
        isnull("date") & (col("line") != "")
    )
    return malformed_lines.select(
        "file_name", (col("line_no") + 2).alias("line_no"), "line"
    )


def audit_cache(files: DataFrame) -> DataFrame:
    """Report each file's statistics and load status: ``ok``, ``empty``, ``damaged`` or ``ignored``."""
    date_counts = (
        _parse_lines(_split_file_lines(files.repartition("file_name")))
        .groupBy("file_name", "date")
        .agg(count_if(col("line") != "").alias("lines"), count("j").alias("with_j"))
    )
    has_date = col("date").isNotNull()
    file_stats = date_counts.groupBy("file_name").agg(
        F.sum(when(has_date, col("lines")).otherwise(0)).alias("good_lines"),
        F.sum(when(has_date, 0).otherwise(col("lines"))).alias("bad_lines"),
        count("date").alias("dates"),
        F.max("date").alias("last_date"),
        bool_or(has_date & (col("with_j") > 0)).alias("has_j"),
    )
    status = (
        when(~col("file_name").endswith(SUFFIX), "ignored")
        .when((col("bad_lines") > 0) | (col("good_lines") > col("dates")), "damaged")
        .when(col("good_lines") == 0, "empty")
        .otherwise("ok")
    )
    return file_stats.select(
        "file_name", status.alias("status"), *file_stats.columns[1:]
    )


def code_to_file_name(code: Column) -> Column:
    """Convert a code to its CSV file name, escaping unsupported characters."""
    stem = regexp_replace(code, _AMBIGUOUS_PERCENT, "%25")
    for character, escape in _ESCAPES.items():
        stem = replace(stem, lit(character), lit(escape))
    return concat(stem, lit(SUFFIX))


def file_name_to_code(file_name: Column) -> Column:
    """Invert :func:`code_to_file_name`. The code remains a string to preserve leading zeros."""
    stem = left(file_name, length(file_name) - len(SUFFIX))
    for character, escape in _ESCAPES.items():
        stem = replace(stem, lit(escape), lit(character))
    return regexp_replace(stem, _ESCAPED_PERCENT, "%")


def _estimate_read_tasks(spark: SparkSession, folder: str) -> int:
    """Estimate the tasks needed to use all cores, with at most one input split of full files each.

    Spark assumes a 4 MB open cost per file, producing tasks that take longer to start than to run.
    """
    files_per_task = max(spark._jconf.filesMaxPartitionBytes() // _FULL_FILE_BYTES, 1)
    file_count = HadoopFolder(spark, folder).count(f"*{SUFFIX}")
    return max(spark.sparkContext.defaultParallelism, file_count // files_per_task + 1)


def _needs_custom_reader(name: str) -> bool:
    """Return whether Spark skips this CSV name (leading dot or underscore) or fails on it (colon)."""
    return name.endswith(SUFFIX) and (name.startswith((".", "_")) or ":" in name)


def _split_file_lines(files: DataFrame) -> DataFrame:
    """Replace ``content`` with a ``lines`` array that excludes the header."""
    lines = when(col("file_name").endswith(SUFFIX), split("content", "\r?\n"))
    file_lines = files.withColumn("lines", lines).drop("content")
    return file_lines.withColumn("lines", F.slice("lines", 2, size("lines")))


def _parse_lines(file_lines: DataFrame) -> DataFrame:
    """Parse :func:`_split_file_lines` output as ``LINE_SCHEMA``; no lines yields one null row."""
    numeric_columns = {
        field.name: get("fields", position).try_cast(field.dataType)
        for position, field in enumerate(LINE_SCHEMA)
        if field.name in _NUMERIC_COLUMNS
    }
    return (
        file_lines.select("*", posexplode_outer("lines").alias("line_no", "line"))
        .drop("lines")
        .withColumn("date", _parse_line_date(col("line")))
        .withColumn(
            "fields",
            split(regexp_replace("line", _NON_NUMERIC_FIELD_PATTERN, ","), ","),
        )
        .withColumns(numeric_columns)
        .withColumns(finite_columns(_NUMERIC_COLUMNS))
    )


def _parse_line_date(line: Column) -> Column:
    """Parse only the date field (null if invalid), so that date filters skip numeric parsing."""
    date_field = substring_index(line, ",", 1)
    return when(trim(date_field).rlike(_DATE_FIELD_PATTERN), date_field).try_cast(DATE)
