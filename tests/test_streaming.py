"""Streaming consumers against DuckDB SQL stating their results; publishing as an exact round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.sources import tables


def test_consumer_on_empty_topic(spark, tmp_path):
    from farebox.schemas import TRIP_MESSAGES
    from farebox.streaming.topic import Consumer, subscribe

    topic = tmp_path / "topic"
    spark.createDataFrame([], TRIP_MESSAGES).write.parquet(str(topic))
    consumer = Consumer(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    consumer.run(subscribe(spark, str(topic)))
    assert consumer.delivered(spark).count() == 0
    assert consumer.quarantined(spark).columns == ["msg_partition", "msg_offset", "value"]


def _installments(spark, root, topic):
    """Write the topic's messages in two installments split at the median publish time."""
    messages = tables.trip_messages(spark, root)
    cutoff = messages.agg(F.percentile_approx("msg_ts", 0.5)).first()[0]
    yield messages.where(F.col("msg_ts") < F.lit(cutoff))
    yield messages.where(F.col("msg_ts") >= F.lit(cutoff))


def test_totals_of_odd_counters_and_of_an_empty_topic(spark, tmp_path):
    from farebox.schemas import TRIP_MESSAGES
    from farebox.streaming import topic as T

    topic, out, checkpoint = (str(tmp_path / name) for name in ("topic", "out", "checkpoint"))
    spark.createDataFrame([], TRIP_MESSAGES).write.parquet(topic)
    assert tuple(T.message_totals(T.subscribe(spark, topic), out, checkpoint).first()) == (0, 0, 0, None)
    assert T.trips_per_base(T.subscribe(spark, topic), str(tmp_path / "bases"), str(tmp_path / "bases_checkpoint")).count() == 0
    # Made-up counters around the edges of a bitmap, some of them delivered again later.
    numbers = [[-5, 0, 1, 7, 8, 32767, 32768], [32768, 32769, 65536, -5, -32768], [0, 2**40, 2**40, 8, 9, None]]
    seen: set[int] = set()
    for offset, part in enumerate(numbers):
        rows = [(0, 10 * offset + i, None, None if n is None else f'{{"number": {n}}}') for i, n in enumerate(part)]
        spark.createDataFrame(rows, TRIP_MESSAGES).coalesce(1).write.mode("append").parquet(topic)
        seen |= {n for n in part if n is not None}
        totals = T.message_totals(T.subscribe(spark, topic), out, checkpoint).first()
        assert (totals.distinct_numbers, totals.number_sum) == (len(seen), sum(seen))
    assert (totals.messages, totals.good) == (18, 17)
