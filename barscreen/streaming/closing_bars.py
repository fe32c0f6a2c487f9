"""Filtering of streamed closing bars, so that each symbol's dates strictly increase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from barscreen.operators.bars import min_arrival_of_later_dates
from barscreen.schemas import ARRIVAL, BAR_KEY, KDJ_INPUTS


def drop_out_of_order_bars(deliveries: DataFrame) -> DataFrame:
    """Keep each bar's first delivery in a batch, unless a later bar of its symbol arrived earlier.

    Deliveries are aggregated per bar before they are grouped by symbol, so a frequently
    redelivered symbol does not cause skew.
    """
    first_delivery = F.min(struct(*ARRIVAL, *KDJ_INPUTS)).alias("first")
    return (
        deliveries.groupBy(*BAR_KEY)
        .agg(first_delivery)
        .withColumn("cutoff", min_arrival_of_later_dates(col("first"), "symbol"))
        .filter(isnull("cutoff") | (col("first") < col("cutoff")))
        .select(*BAR_KEY, "first.*")
    )
