"""Incremental signal computation from saved state, for users who do not store bar history."""

from pyspark.sql import DataFrame, SparkSession

from barscreen.operators.kdj_state import (
    SAVED_STATES,
    STATE_KEY,
    extend_kdj,
    with_periods,
)
from barscreen.operators.series import SYMBOL_KEYS, pack_series
from barscreen.operators.signals import with_signal
from barscreen.schemas import BAR_KEY, KDJ_INPUTS, SIGNALS
from barscreen.settings import DEFAULT_BAND, DEFAULT_PERIODS, Band, Periods
from barscreen.sources.versions import KeyedTable


def extend_from_state(
    bars: DataFrame,
    state_folder: str,
    periods: Periods = DEFAULT_PERIODS,
    band: Band = DEFAULT_BAND,
) -> DataFrame:
    """Return KDJ and signals for ``bars`` newer than each symbol's state, and update the state.

    The state table starts empty and holds one fixed-size row per symbol and periods. Rows for
    symbols without new bars are unchanged. Signals are written before the state is updated, so
    after a failure at any point the caller can rerun and get them from :func:`read_saved_signals`.
    """
    spark = bars.sparkSession
    state_table = KeyedTable(spark, state_folder, SAVED_STATES, STATE_KEY)
    series = with_periods(pack_series(bars, SYMBOL_KEYS, KDJ_INPUTS), periods)
    kdj_bars, updated_states = extend_kdj(state_table.read(), series)
    signals = with_signal(kdj_bars, band).select(*SIGNALS.names)
    _signal_table(spark, state_folder, periods).upsert(signals)
    state_table.upsert(updated_states)
    return signals


def read_saved_signals(
    spark: SparkSession, state_folder: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Read all signals that :func:`extend_from_state` saved in this folder for ``periods``."""
    return _signal_table(spark, state_folder, periods).read()


def _signal_table(
    spark: SparkSession, state_folder: str, periods: Periods
) -> KeyedTable:
    return KeyedTable(
        spark, f"{state_folder}/signals/{periods.n}-{periods.m}", SIGNALS, BAR_KEY
    )
