"""Exchange listings and the universe of codes to track."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
    when,
)

from barscreen.functions.values import true_labels
from barscreen.operators.dedupe import latest_per_key
from barscreen.settings import SHANGHAI, SHENZHEN

# Source column names for each exchange's code and name, in English and the original Chinese.
LISTING_COLUMNS = {
    SHANGHAI: {
        "code": ("security_code", "证券代码"),
        "name": ("security_name", "证券简称"),
    },
    SHENZHEN: {
        "code": ("a_share_code", "A股代码"),
        "name": ("a_share_name", "A股简称"),
    },
}
CODE_PATTERN = r"\A[0-9]{6}\z"
SYMBOL_PATTERN = r"\A(sh|sz)[0-9]{6}\z"


class ListingError(ValueError):
    """Raised when an exchange listing is invalid."""


class EmptyListingError(ListingError):
    """Raised when an exchange listing is empty, which would silently drop half the market."""


def normalize_listing(listing: DataFrame, exchange: str) -> DataFrame:
    """Normalize an exchange listing to the schema ``exchange, ordinal, code, name, industry``.

    ``ordinal`` orders duplicate rows for a code. Raises :class:`ListingError` if the code column
    is missing; other missing columns are filled with nulls.
    """
    rename_map = {
        old: new
        for new, aliases in LISTING_COLUMNS[exchange].items()
        for old in aliases
    }
    renamed = listing.withColumnsRenamed(rename_map)
    if "code" not in renamed.columns:
        expected = " or ".join(LISTING_COLUMNS[exchange]["code"])
        raise ListingError(
            f"the listing of exchange {exchange!r} has no column {expected}"
        )
    dtypes = {
        "ordinal": "long",
        "code": "string",
        "name": "string",
        "industry": "string",
    }
    columns = [
        (col(name) if name in renamed.columns else lit(None)).cast(dtype).alias(name)
        for name, dtype in dtypes.items()
    ]
    return renamed.select(lit(exchange).alias("exchange"), *columns)


def stack_listings(shanghai: DataFrame, shenzhen: DataFrame) -> DataFrame:
    """Normalize and union both listings, producing the input for the functions below."""
    return normalize_listing(shanghai, SHANGHAI).unionByName(
        normalize_listing(shenzhen, SHENZHEN)
    )


def require_both_exchanges(listings: DataFrame) -> None:
    """Raise :class:`EmptyListingError` if either exchange has no rows."""
    for exchange in LISTING_COLUMNS:
        # Unlike isEmpty, which opens every partition, take stops at the first non-empty one.
        if not listings.select("exchange").filter(col("exchange") == exchange).take(1):
            raise EmptyListingError(f"the listing of exchange {exchange!r} is empty")


def exchange_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate by exchange and code, keeping the name with the highest ``ordinal``."""
    return latest_per_key(
        _drop_null_codes(listings), ["exchange", "code"], ["ordinal"], ["name"]
    )


def symbol_universe(listings: DataFrame) -> DataFrame:
    """Return one row per listed code: ``code, name, exchange, symbol, industry``.

    A code listed on both exchanges gets the Shanghai symbol but the Shenzhen name and industry.
    """
    in_shanghai = col("exchange") == SHANGHAI
    entry = struct((~in_shanghai).alias("preferred"), "ordinal", "name", "industry")
    codes = (
        _drop_null_codes(listings)
        .groupBy("code")
        .agg(
            F.max(entry).alias("entry"),
            _exchange(bool_or(in_shanghai)).alias("exchange"),
        )
    )
    symbol = concat("exchange", "code").alias("symbol")
    return codes.select("code", "entry.name", "exchange", symbol, "entry.industry")


def resolve_symbol(listings: DataFrame, code: str) -> DataFrame:
    """Return a one-row universe for ``code``, defaulting to Shenzhen if not listed in Shanghai."""
    matches = listings.filter((col("exchange") == SHANGHAI) & (col("code") == code))
    entry = matches.agg(
        coalesce(F.max("code"), lit(code)).alias("code"),
        _exchange(count("*") > 0).alias("exchange"),
    )
    return entry.select("code", concat("exchange", "code").alias("symbol"))


def listing_conflicts(listings: DataFrame) -> DataFrame:
    """Report issues that :func:`symbol_universe` handles silently, one row per code and issue."""
    per_listing = (
        _drop_null_codes(listings)
        .groupBy("code", "exchange")
        .agg(
            count("*").alias("rows"), (F.min("name") != F.max("name")).alias("renamed")
        )
    )
    issues = true_labels(
        {
            "repeated": F.max("rows") > 1,
            "renamed": bool_or("renamed"),
            "both_exchanges": count("*") > 1,
            "malformed": ~col("code").rlike(CODE_PATTERN),
        }
    )
    return (
        per_listing.groupBy("code")
        .agg(issues.alias("issues"), F.sum("rows").alias("listing_rows"))
        .select("code", explode("issues").alias("issue"), "listing_rows")
    )


def _drop_null_codes(listings: DataFrame) -> DataFrame:
    return listings.filter(col("code").isNotNull())


def _exchange(listed_in_shanghai: Column) -> Column:
    return when(listed_in_shanghai, SHANGHAI).otherwise(SHENZHEN)
