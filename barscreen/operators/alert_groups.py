"""Group symbols with matching alerts, so one market move is not counted as many opportunities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, lit, unix_date

from barscreen.operators.components import connected_components
from barscreen.operators.series import series_window
from barscreen.operators.skew import salted_join
from barscreen.session import checkpoint
from barscreen.settings import BUY


def group_by_shared_alerts(
    symbols: DataFrame, onsets: DataFrame, sequence_length: int = 4
) -> DataFrame:
    """Return each symbol's ``group_id`` (the smallest symbol in its group) and ``group_size``.

    Symbols are connected when ``sequence_length`` consecutive onsets match on date and signal, and
    each group is a connected component. Symbols sharing a sequence get an edge to the smallest of
    them instead of pairwise edges, so a market-wide move produces one edge per symbol.
    """
    onset_key = unix_date("date").cast("long") * 2 + (col("signal") == BUY).cast("long")
    onset_cols = {
        f"onset_{i}": lead(onset_key, i).over(series_window())
        for i in range(sequence_length)
    }
    sequences = checkpoint(
        onsets.withColumns(onset_cols).select("symbol", *onset_cols).dropna()
    )
    shared_sequences = (
        sequences.groupBy(*onset_cols)
        .agg(F.min("symbol").alias("parent"), count("*").alias("sharers"))
        .filter(col("sharers") > 1)
    )
    edges = salted_join(sequences, shared_sequences, list(onset_cols), ["symbol"])
    components = connected_components(
        edges.select(col("symbol").alias("node"), "parent")
    )

    members = components.select(
        col("node").alias("symbol"), col("parent").alias("group_id")
    )
    sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    grouped = salted_join(members, sizes, ["group_id"], ["symbol"]).unionByName(
        sizes.withColumn("symbol", col("group_id"))
    )
    return symbols.join(grouped, "symbol", "left").select(
        "symbol",
        coalesce("group_id", "symbol").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
