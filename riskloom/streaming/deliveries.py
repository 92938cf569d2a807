"""The first delivery of every event in a stream, from keyed state.

A topic repeats events, at once or weeks later, and files of records can arrive
out of order. The state holds one delivery per event id: the earliest published
so far. A batch only touches the ids that it delivers, so it costs the same
however many events were seen before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_deliveries(events: DataFrame, stored: DataFrame) -> DataFrame:
    """The deliveries of a stream (event_id, published_at, partition, offset, ...) to accept.

    Events in ``stored`` are never accepted. Should a delivery turn up that was
    published before the accepted one, it follows with ``replaces`` set.
    """
    deliveries = events.join(stored.select("event_id"), "event_id", "left_anti").select(
        "event_id", F.unix_micros("published_at").alias("published_micros"), "partition", "offset",
        F.current_timestamp().alias("_batch"))  # one time for all rows of a batch, also when it runs again
    known = deliveries.groupBy("event_id").agg(
        F.min(F.struct("published_micros", "partition", "offset", "_batch")).alias("_first"),
        F.min("_batch").alias("_oldest"), F.max("_batch").alias("_newest"))
    # Every id that a batch delivers comes out again; only an earliest delivery that this batch brought is news.
    return known.where(F.col("_first._batch") == F.col("_newest")).select(
        "event_id", "_first.published_micros", "_first.partition", "_first.offset",
        (F.col("_oldest") < F.col("_newest")).alias("replaces"))
