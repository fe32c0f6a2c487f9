"""Key texts so that spans found anywhere in the corpus can be joined back to their source rows."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    flatten,
    lit,
    struct,
)

from barscreen.llm.arrays import unpack_list_array, merge_spans
from barscreen.llm.tasks import (
    apply_in_blocks,
    unique_column_name,
    utf8,
    with_struct_fields,
)

# Texts are keyed by id and checksum. The checksum distinguishes different texts with the same id.
TEXT_KEY = ["doc", "variant"]
SPAN_SCHEMA = "doc long, variant long, start long, end long"
_MAX_DOC_ID = (1 << 63) - 1


def keyed_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Select ``doc, variant, text``, with the text as bytes. Null ids sort last."""
    return docs.select(*_text_key(doc_id, text), utf8(text).alias("text"))


def remove_spans(
    docs: DataFrame,
    spans_df: DataFrame,
    remove_fn: Callable[[bytes, np.ndarray, np.ndarray], tuple[bytes, int]],
    doc_id: str,
    text: str,
    **names: str,
) -> DataFrame:
    """Join each row to its spans and apply ``remove_fn(text, starts, ends) -> (kept, size)``.

    ``names`` maps the fields ``kept``, ``size``, ``removed`` and ``spans`` to output column names.
    """

    def remove_block_spans(texts: pa.Array, endpoints: pa.Array) -> pa.Array:
        offsets, values = unpack_list_array(endpoints)
        rows = []
        for data, bounds in zip(
            texts.to_pylist(), np.split(values.to_numpy(), offsets[1:-1])
        ):
            starts, ends = (
                merge_spans(bounds[::2], bounds[1::2])
                if len(bounds)
                else (bounds, bounds)
            )
            spans = list(zip(starts.tolist(), ends.tolist()))
            rows.append(
                (
                    *remove_fn(data, starts, ends),
                    sum(end - start for start, end in spans),
                    spans,
                )
            )
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        fields = {"kept": pa.binary(), "size": pa.int64(), "removed": pa.int64()}
        return pa.array(rows, pa.struct({**fields, "spans": pa.list_(span_type)}))

    join_key = unique_column_name(docs, "text_key")
    endpoints_col = unique_column_name(docs, "span_edges")
    endpoints_df = spans_df.groupBy(struct(*TEXT_KEY).alias(join_key)).agg(
        flatten(collect_list(array("start", "end"))).alias(endpoints_col)
    )
    joined_df = docs.withColumn(join_key, struct(*_text_key(doc_id, text))).join(
        endpoints_df, join_key, "left"
    )
    schema = "kept binary, size long, removed long, spans array<struct<start: long, end: long>>"
    result = apply_in_blocks(remove_block_spans, schema, utf8(text), col(endpoints_col))
    return with_struct_fields(joined_df, result, **names).drop(join_key, endpoints_col)


def without(data: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Return ``data`` with the given spans removed. Spans must be sorted and disjoint."""
    gaps = zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    return b"".join(data[start:end] for start, end in gaps)


def _text_key(doc_id: str, text: str) -> list[Column]:
    doc = coalesce(col(doc_id).cast("long"), lit(_MAX_DOC_ID))
    return [doc.alias("doc"), crc32(utf8(text)).alias("variant")]
