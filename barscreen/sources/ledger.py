"""Per-code state that lets the daily run avoid scanning the stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from barscreen.operators.kdj_state import KDJ_STATE
from barscreen.schemas import DATE, INT, LONG, TEXT, schema_of
from barscreen.session import checkpoint
from barscreen.sources.versions import KeyedTable

LEDGER_SCHEMA = schema_of(
    code=TEXT, n=INT, m=INT, last_date=DATE, state=KDJ_STATE, store_version=LONG
)
_STATE_COLUMNS = ("n", "m", "state")


class Ledger:
    """Tracks each stored code's last date and, if its KDJ values are valid, its KDJ state.

    Entries record the store version. Bars written after that version, by another job or by a run
    that failed before updating the ledger, invalidate their codes' state on the next read.
    Overwriting the store starts a new ledger. This ensures that stale state is never used.
    """

    def __init__(self, store: KeyedTable) -> None:
        self._store = store

    def read(self) -> DataFrame:
        """Return the entries, first reconciling any bars written without a ledger update."""
        entries = self._entries()
        recorded_version = 0
        if self._table().versions.newest():
            recorded_version = entries.agg(F.max("store_version")).first()[0] or 0
        if recorded_version < self._store.versions.newest():
            unrecorded_bars = self._store.read_versions().filter(
                col("written") > recorded_version
            )
            changed_codes = unrecorded_bars.groupBy("code").agg(
                F.max("date").alias("date")
            )
            null_state = {
                name: lit(None).cast(LEDGER_SCHEMA[name].dataType)
                for name in _STATE_COLUMNS
            }
            self.record(
                changed_codes.join(entries, "code", "left")
                .withColumn("last_date", greatest("date", "last_date"))
                .withColumns(null_state)
            )
            entries = self._entries()
        return entries.drop("store_version")

    def record(self, states: DataFrame) -> None:
        """Upsert ``states``, which must cover every code whose bars were just written."""
        version = lit(self._store.versions.newest()).cast(LONG)
        self._table().upsert(states.withColumn("store_version", version))

    def _entries(self) -> DataFrame:
        """Read the ledger table. A run reuses it, so checkpoint it to merge versions only once."""
        table = self._table()
        return (
            checkpoint(table.read()) if len(table.versions.live()) > 1 else table.read()
        )

    def _table(self) -> KeyedTable:
        live_versions = self._store.versions.live()
        folder = f"{self._store.versions.uri}/ledger/{live_versions[0].since if live_versions else 1}"
        return KeyedTable(self._store.spark, folder, LEDGER_SCHEMA, ["code"])
