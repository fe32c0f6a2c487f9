"""Builders for small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.brute_force import TextsById

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One",
    "a\xa0b\x1cc\x00d",
    "é 停牌 🙂",
    "É 停牌 🙂",
]
# Names that could collide with operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "bucket cell count doc document draw fields id key kept_ loser offset position raked rank "
    "record row size span_edges start text_key tokens total turn value_0 variant a.b"
).split()


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with newly generated ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(32):x}"
    return " ".join(words)


def assign_doc_ids(texts: list[str | None]) -> TextsById:
    """Assign sparse, unordered IDs to the texts, including negative values."""
    ids = random.Random(len(texts)).sample(range(-(10**12), 10**12), len(texts))
    return dict(zip(ids, texts))


def documents(
    spark: SparkSession, texts: TextsById | list[tuple], num_partitions: int = 3
) -> DataFrame:
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
