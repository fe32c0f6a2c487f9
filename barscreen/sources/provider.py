"""Sources of new bars: a feed table, a live quote service, or its recorded responses."""

import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple, Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    posexplode_outer,
    row_number,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from barscreen.functions.values import finite_columns
from barscreen.operators.dedupe import latest_per_key
from barscreen.operators.ingest import to_provider_requests, ingest_bars
from barscreen.schemas import (
    BAR_VALUES,
    DATE,
    HISTORY_KEY,
    LONG,
    TEXT,
    double_fields,
    schema_of,
)
from barscreen.settings import SHANGHAI, SHENZHEN
from barscreen.sources.versions import empty_dataframe, publish

REQUEST_FIELDS = ("symbol", "start_date", "end_date", "adjust")
FAILURE_SCHEMA = schema_of(code=TEXT, error=TEXT)
RESPONSE_SCHEMA = schema_of(
    code=TEXT, position=LONG, date=DATE, **double_fields(*BAR_VALUES), error=TEXT
)


class QuoteClient(Protocol):
    """A callable that makes one quote service request. It is pickled and called on executors.

    Dates are inclusive and formatted as ``yyyyMMdd``. The response has ``date`` and the seven bar
    value columns; other columns are ignored. None or an empty DataFrame means no bars matched.
    """

    def __call__(
        self, *, symbol: str, start_date: str, end_date: str, adjust: str
    ) -> pd.DataFrame | None: ...


class FetchResult(NamedTuple):
    """The fetched bars, and ``code, error`` rows for requests that failed after all retries."""

    bars: DataFrame
    failures: DataFrame


class BarSource(Protocol):
    """Interface for sources that execute a fetch plan."""

    def fetch(self, plan: DataFrame, as_of: datetime) -> FetchResult:
        """Fetch the bars requested by ``plan`` at ``as_of``, with one row per code and date."""


@dataclass(frozen=True)
class FeedSource:
    """A :class:`BarSource` backed by a table of feed messages."""

    feed: DataFrame

    def fetch(self, plan: DataFrame, as_of: datetime) -> FetchResult:
        """Return the requested bars from the feed messages received by ``as_of``."""
        return FetchResult(
            ingest_bars(self.feed, plan, as_of),
            empty_dataframe(plan.sparkSession, FAILURE_SCHEMA),
        )

    def for_code(self, code: str) -> "FeedSource":
        """Return a source filtered to one code, with the predicate pushed down to the file scan."""
        return FeedSource(
            self.feed.where(col("symbol").isin(SHANGHAI + code, SHENZHEN + code))
        )


@dataclass(frozen=True)
class ProviderSource:
    """A :class:`BarSource` that calls a live service with up to ``connections`` parallel requests.

    Each request is tried up to ``attempts`` times, with exponential backoff from
    ``backoff_seconds``. A failed request does not stop the others; its code is planned again in
    the next run. ``pause_seconds`` throttles each connection's requests to respect rate limits.
    """

    client: QuoteClient
    landing_folder: str
    connections: int = 8
    attempts: int = 3
    backoff_seconds: float = 1.0
    pause_seconds: float = 0.0

    def __post_init__(self) -> None:
        if self.connections < 1 or self.attempts < 1:
            raise ValueError("connections and attempts must be at least 1")

    def fetch(self, plan: DataFrame, as_of: datetime | None = None) -> FetchResult:
        """Execute the requests in ``plan`` and write the responses to a table in ``landing_folder``.

        Downstream steps read that table, so they never reissue a request. Bars outside the
        requested range are dropped, and duplicate dates keep the last row. ``as_of`` is ignored
        because a live service only returns current data.
        """
        pending = plan.where(col("start_date") <= col("end_date"))
        requests = to_provider_requests(pending).select("code", *REQUEST_FIELDS)
        responses = requests.repartition(self.connections, "code").mapInArrow(
            self._serve, RESPONSE_SCHEMA
        )
        return _build_fetch_result(publish(responses, self.landing_folder), pending)

    def _serve(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(RESPONSE_SCHEMA)
        for batch in batches:
            for request in batch.to_pylist():
                yield self._answer(request.pop("code"), request, schema)
                time.sleep(self.pause_seconds)

    def _answer(
        self, code: str, request: dict[str, str], schema: pa.Schema
    ) -> pa.RecordBatch:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                return _to_response_batch(code, self.client(**request), schema)
            except Exception as error:
                failure = {"code": code, "error": f"{type(error).__name__}: {error}"}
        return pa.RecordBatch.from_pylist([failure], schema)


@dataclass(frozen=True)
class RecordedSource:
    """A :class:`BarSource` that replays the responses in ``answers`` to reproduce a run offline.

    Each request consumes its symbol's responses in recorded order until one succeeds or
    ``attempts`` is exhausted. A request with no recorded response also fails.
    """

    answers: DataFrame
    landing_folder: str
    attempts: int = ProviderSource.attempts

    def fetch(self, plan: DataFrame, as_of: datetime | None = None) -> FetchResult:
        """Write the same landing table as :meth:`ProviderSource.fetch`, using recorded responses."""
        request_keys = ["symbol", "adjust"]
        has_error = isnotnull("error")
        request_window = Window.partitionBy(*request_keys)
        outcome_window = request_window.orderBy(
            has_error, when(~has_error, col("attempt")), desc("attempt")
        )
        final_attempts = (
            self.answers.withColumn(
                "attempt", row_number().over(request_window.orderBy("answer_id"))
            )
            .where(col("attempt") <= self.attempts)
            .withColumn("place", row_number().over(outcome_window))
            .where(col("place") == 1)
        )
        pending = plan.where(col("start_date") <= col("end_date"))
        error = when(isnull("attempt"), "no answer was recorded").otherwise(
            col("error")
        )
        bars = posexplode_outer(when(~has_error, col("bars"))).alias("position", "bar")
        exploded = pending.join(final_attempts, request_keys, "left").select(
            "code", bars, error.alias("error")
        )
        responses = exploded.select("code", "position", "bar.*", "error")
        return _build_fetch_result(publish(responses, self.landing_folder), pending)


def _build_fetch_result(responses: DataFrame, plan: DataFrame) -> FetchResult:
    in_range = responses.join(
        plan.select("code", "start_date", "end_date"), "code"
    ).where(col("date").between(col("start_date"), col("end_date")))
    bars = latest_per_key(in_range, HISTORY_KEY, ["position"], BAR_VALUES)
    return FetchResult(
        bars.withColumns(finite_columns(BAR_VALUES)),
        responses.dropna(subset="error").select(*FAILURE_SCHEMA.names),
    )


def _to_response_batch(
    code: str, quotes: pd.DataFrame | None, schema: pa.Schema
) -> pa.RecordBatch:
    if quotes is None or quotes.empty:
        return pa.RecordBatch.from_pylist([], schema)
    dates = pd.to_datetime(
        quotes["date"].astype(str).str[:10], format="ISO8601", errors="coerce"
    )
    columns = {
        "code": pa.repeat(code, len(quotes)),
        "position": pa.array(range(len(quotes))),
        "date": pa.array(dates).cast(pa.date32()),
        **{
            name: pd.to_numeric(quotes[name], errors="coerce").astype(float)
            for name in BAR_VALUES
        },
        "error": pa.nulls(len(quotes), pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns, schema)
