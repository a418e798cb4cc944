"""Splits a feed into increments by receipt time, so an interrupted run loses at most one."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sanimart.functions.dates import timestamp_ntz_literal


def split_into_increments(
    feed: DataFrame, num_increments: int, watermark: str | None
) -> Iterator[tuple[DataFrame, str]]:
    """Yield up to `num_increments` increments of equal duration, each with its end timestamp.

    Increments that end at or before `watermark` are skipped, except the last. The first one yielded
    has no lower bound, so late-arriving rows behind the watermark are not lost; the caller must
    deduplicate against its record of rows already loaded.
    """
    received_at = col("dt_recebimento")
    bounds = feed.agg(F.min(received_at), F.max(received_at)).first()
    earliest, latest = (bound or datetime.min for bound in bounds)
    end_times = sorted(
        {
            earliest + (latest - earliest) * step // num_increments
            for step in range(1, num_increments + 1)
        }
    )
    if watermark:
        end_times = [
            end for end in end_times if end > datetime.fromisoformat(watermark)
        ] or [latest]
    for end in end_times:
        yield feed.filter(received_at <= timestamp_ntz_literal(end)), end.isoformat()
        feed = feed.filter(received_at > timestamp_ntz_literal(end))
