"""Column helpers for cleaning and comparing numeric values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null.

    Spark sorts NaN above every number, so it would otherwise be treated as a record high.
    """
    return when(F.abs(value) < float("inf"), value)


def finite_columns(column_names: Iterable[str]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that casts each column to a finite double or null."""
    return {name: finite_or_null(col(name).cast("double")) for name in column_names}


def price_return(start_price: Column, end_price: Column) -> Column:
    """Compute the simple return between two prices; null unless both are positive.

    Forward adjustment can make historical prices zero or negative, where a ratio is meaningless.
    """
    return when(
        (start_price > 0) & (end_price > 0), try_divide(end_price, start_price) - 1
    )


def true_labels(checks: dict[str, Column]) -> Column:
    """Return an array of the labels whose check is true, in input order."""
    return array_compact(
        array(*[when(check, label) for label, check in checks.items()])
    )
