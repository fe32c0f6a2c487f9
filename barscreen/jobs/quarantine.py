"""Validate the feed and quarantine invalid messages for review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from barscreen.operators.feed_quality import with_validation_errors
from barscreen.sources.versions import publish


def quarantine_feed(
    feed: DataFrame, trading_days: DataFrame, clean_folder: str, quarantine_folder: str
) -> DataFrame:
    """Publish valid messages to the clean table and invalid ones, with reasons, to quarantine.

    Both outputs are deduplicated by ``feed_id``. Duplicates have the same validation result, so the
    feed is split first and each row is shuffled only once. Returns the quarantine table.
    """
    validated_feed = with_validation_errors(feed, trading_days)
    is_valid = size("reasons") == 0
    publish(
        validated_feed.filter(is_valid).drop("reasons").dropDuplicates(["feed_id"]),
        clean_folder,
    )
    return publish(
        validated_feed.filter(~is_valid).dropDuplicates(["feed_id"]), quarantine_folder
    )
