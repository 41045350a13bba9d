"""Subscribing, consuming, publishing and running totals over a trip topic."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.expressions import month_start
from farebox.operators.joins import join_known_zones
from farebox.schemas import TRIP_MESSAGES, struct
from farebox.session import session_settings
from farebox.sources.files import read_if_there
from farebox.streaming.messages import decoded_columns, encode_messages, parse_messages

# Exact distinct counters need state for every counter seen; RocksDB keeps that
# state on local disk instead of the executor heap.
STATEFUL_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def file_source_path(path: str) -> str:
    """A path a file stream source accepts: a folder as is, a single file as a one-file glob."""
    if path.endswith("/") or "*" in path or "[" in path:
        return path
    name = path.rsplit("/", 1)[-1]
    if "." in name:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def subscribe(
    spark: SparkSession,
    topic: str,
    kafka_servers: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic as a stream from its earliest offset.

    With ``kafka_servers`` the topic is a Kafka topic; otherwise it is a folder
    (or file) of Parquet rows of (msg_partition, msg_offset, msg_ts, value).
    Either way the stream has those four columns. The per-trigger limits bound
    the size of a micro-batch, so a consumer that falls behind catches up in
    batches of known size instead of one huge one.
    """
    if kafka_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        raw = reader.load()
        return raw.select(
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_ts"),
            F.col("value").cast(T.StringType()).alias("value"),
        )
    reader = spark.readStream.schema(TRIP_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_source_path(topic))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class Consumer:
    """A named consumer: delivers decoded messages, and sets undecodable ones aside in a table of their own.

    Each micro-batch is written to ``delivered/batch=<id>`` and ``quarantined/batch=<id>``
    below ``output``. The checkpoint fixes which messages a batch has, so one that
    was cut short, between the two writes or within one, is written again in the
    same place: no message is lost or repeated in either table.
    """

    def __init__(self, output: str, checkpoint: str):
        self.output, self.checkpoint = output, checkpoint

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            decoded_columns(parsed.where("_good")).write.mode("overwrite").parquet(f"{self.output}/delivered/batch={batch_id}")
            parsed.where("NOT _good").select(*QUARANTINED.names).write.mode("overwrite").parquet(f"{self.output}/quarantined/batch={batch_id}")
        finally:
            parsed.unpersist()

    def start(self, stream: DataFrame, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self._write).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
        return writer.start()

    def run(self, stream: DataFrame) -> None:
        """Deliver everything available now, then stop."""
        _run(self.start(stream))

    def delivered(self, spark: SparkSession) -> DataFrame:
        """The decoded messages delivered so far."""
        return read_if_there(spark, f"{self.output}/delivered", DELIVERED).select(*DELIVERED.names)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """The messages set aside so far, with where they came from."""
        return read_if_there(spark, f"{self.output}/quarantined", QUARANTINED).select(*QUARANTINED.names)


DELIVERED = struct(
    ("msg_partition", T.IntegerType()), ("msg_offset", T.LongType()), ("number", T.LongType()), ("dispatching_base_num", T.StringType()),
    ("pickup_datetime", T.TimestampType()), ("dropoff_datetime", T.TimestampType()), ("pickup_locationid", T.LongType()), ("dropoff_locationid", T.LongType()),
)
QUARANTINED = struct(("msg_partition", T.IntegerType()), ("msg_offset", T.LongType()), ("value", T.StringType()))


def publish(stream: DataFrame, topic: str, checkpoint: str, kafka_servers: str | None = None) -> StreamingQuery:
    """Publish every row of a stream as a keyless JSON value.

    Offline the topic is a folder of JSON lines; the file sink's log and the
    checkpoint make a restart neither resend nor lose rows.
    """
    values = encode_messages(stream)
    if kafka_servers:
        writer = values.writeStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic)
    else:
        writer = values.writeStream.format("text").option("path", topic)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _complete_to_path(result: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Run a stateful aggregate in complete mode, replacing ``path`` with the totals after each batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    with session_settings(result.sparkSession, STATEFUL_SETTINGS):
        return (
            result.writeStream.outputMode("complete")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


TOTALS = struct(("messages", T.LongType()), ("good", T.LongType()), ("distinct_numbers", T.LongType()), ("number_sum", T.LongType()))
# Counters seen, as bitmaps: the bit ``number`` has in its bucket's newest row is set once it has been counted.
COUNTERS = struct(("bucket", T.LongType()), ("bits", T.BinaryType()))
_BATCH = struct(("batch", T.LongType()))


def _before(spark: SparkSession, path: str, schema: T.StructType, batch_id: int | None) -> DataFrame:
    """What the batches before ``batch_id`` wrote (None: all)."""
    rows = read_if_there(spark, path, T.StructType([*schema, *_BATCH]))
    return rows if batch_id is None else rows.where(F.col("batch") < batch_id)


def _latest_totals(spark: SparkSession, output: str, batch_id: int | None = None) -> DataFrame:
    """The newest totals as one row; nothing has been counted before the first."""
    newest = F.max_by(F.struct(*TOTALS.names), "batch")
    none = F.struct(*[F.lit(None if name == "number_sum" else 0).cast("bigint").alias(name) for name in TOTALS.names])
    return _before(spark, f"{output}/totals", TOTALS, batch_id).agg(F.coalesce(newest, none).alias("t")).select("t.*")


def message_totals(stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Running totals of a topic: messages, good messages, distinct counters and their sum.

    Each micro-batch adds to the totals before it, so all four belong to the same
    moment and the topic is read once. A redelivered copy's counter is found in a
    bitmap of the counters seen, one bit each. Both tables are kept by batch: one that
    was cut short is counted again from what was there before it. Returns the latest totals as one row.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_messages(batch).select("_good", "_number").persist(StorageLevel.MEMORY_AND_DISK)
        numbers = parsed.where("_good").select(F.col("_number").alias("number")).distinct().select(
            "number", F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("bit"),
        )
        seen = _before(spark, f"{output}/counters", COUNTERS, batch_id).groupBy("bucket").agg(F.max_by("bits", "batch").alias("bits"))
        known = numbers.join(seen, "bucket", "left")
        byte = F.conv(F.hex(F.substring("bits", F.expr("cast(bit div 8 AS int) + 1"), F.lit(1))), 16, 10).cast("int")
        fresh = known.where(F.coalesce(F.getbit(byte, F.expr("cast(bit % 8 AS int)")), F.lit(0)) == 0)
        new = fresh.agg(F.count("number").alias("distinct_numbers"), F.sum("number").alias("number_sum"))
        counts = parsed.agg(F.count(F.lit(1)).alias("messages"), F.count_if("_good").alias("good"))
        both = counts.select("*", *[new.select(c).scalar().alias(c) for c in new.columns])
        sums = _latest_totals(spark, output, batch_id).unionByName(both).agg(*[F.sum(c).alias(c) for c in TOTALS.names])
        try:
            sums.write.mode("overwrite").parquet(f"{output}/totals/batch={batch_id}")
            merged = numbers.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).unionByName(
                seen.join(numbers.select("bucket").distinct(), "bucket", "left_semi"),
            )
            merged.groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits")).write.mode("overwrite").parquet(f"{output}/counters/batch={batch_id}")
        finally:
            parsed.unpersist()

    _run(stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _latest_totals(stream.sparkSession, output)


def trips_per_base(stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Streaming count of decoded trips per dispatching base and pickup month.

    Good messages with a base and a pickup time are deduplicated by counter,
    then counted; the state lives in the checkpoint and survives a restart.
    The result has one row per base and month, so complete mode rewrites a
    table whose size does not grow with the number of messages.
    """
    parsed = parse_messages(stream)
    trips = decoded_columns(parsed.where(F.col("_good"))).where(
        F.col("dispatching_base_num").isNotNull() & F.col("pickup_datetime").isNotNull()
    )
    counts = trips.dropDuplicates(["number"]).groupBy(
        "dispatching_base_num", month_start("pickup_datetime").alias("pickup_month")
    ).agg(F.count(F.lit(1)).alias("trips"))
    _run(_complete_to_path(counts, output, checkpoint))
    return read_if_there(stream.sparkSession, output, counts.schema)


def fhv_fact(stream: DataFrame, zones: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Add the trips of a topic to a stored FHV fact: each once, with the zones of both ends.

    ``zones`` is the dimension of known zones; trips with another end are left
    out before redelivered copies are. Copies agree in all but their place in the
    topic; the trips seen are state in the checkpoint, which grows with the fact.
    The file sink's log makes a restart neither lose nor repeat a trip.
    """
    trips = decoded_columns(parse_messages(stream).where(F.col("_good"))).drop("msg_partition", "msg_offset")
    located = join_known_zones(trips, zones, columns={"borough": "borough", "zone": "zone", "service_zone": "service_zone"})
    once = located.dropDuplicates(trips.columns).select(*FHV_FACT_COLUMNS)
    with session_settings(stream.sparkSession, STATEFUL_SETTINGS):
        query = once.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(query)
    return read_if_there(stream.sparkSession, output, once.schema)


FHV_FACT_COLUMNS = [
    "number", "dispatching_base_num", "pickup_datetime", "pickup_locationid", "pickup_borough", "pickup_zone", "pickup_service_zone",
    "dropoff_datetime", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "dropoff_service_zone",
]
