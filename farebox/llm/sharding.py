"""Spread documents over shards of near equal size, keeping equal texts together.

Longest-processing-time scheduling: groups, largest first, go to the least
loaded shard, found with a heap. Groups too small to matter on their own are
bundled by hash first, so the scheduler sees a bounded number of items however
many groups there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from farebox.llm.common import read_texts, stored

# Bytes a document costs beside its text (its length field in a shard).
OVERHEAD_BYTES = 8
# A shard is filled from about this many bundles, so bundling leaves shard
# sizes within about a thousandth of each other.
BUNDLES_PER_SHARD = 1024
# Rows numbered by one task when slots are given out.
ROWS_PER_CHUNK = 50_000


def schedule(sizes: Iterable[tuple[int, int]], shards: int) -> dict[int, int]:
    """Map each item of (item, size) to a shard: largest first, always to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every row of ``docs`` a shard and a slot, numbered from 0 without gaps in its shard.

    Rows with equal texts share a shard; NULL and empty texts form one group.
    A group larger than an even share makes its shard the largest. Repeated ids
    are rows of their own. Returns doc_id, size (UTF-8 bytes plus 8), text_crc32,
    shard and slot; an empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    sized = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"), (F.octet_length(content) + OVERHEAD_BYTES).cast("bigint").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(content).alias("text_group"),
        ),
        "shard_sizes",
    )
    rows, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    bundles = shards * BUNDLES_PER_SHARD
    # At most `bundles` groups can each hold 1 / bundles of all bytes: those are
    # items of their own, the rest share their hash bucket's item.
    groups = sized.groupBy("text_group").agg(F.sum("size").alias("size"))
    groups = groups.withColumn("large", F.col("size") >= total / bundles)
    item = F.when(F.col("large"), F.col("text_group")).otherwise(F.pmod("text_group", F.lit(bundles)))
    items = groups.groupBy("large", item.alias("item")).agg(F.sum("size").alias("size")).collect()
    placed = schedule((((r.large, r.item), r.size) for r in items), shards)
    schema = T.StructType([T.StructField("item", T.LongType()), T.StructField("to_shard", T.IntegerType())])
    large, small = (
        F.broadcast(spark.createDataFrame([(i, s) for (is_large, i), s in placed.items() if is_large == kind], schema))
        for kind in (True, False)
    )
    sharded = (
        sized.join(large.withColumnsRenamed({"item": "large_item", "to_shard": "large_shard"}), F.col("text_group") == F.col("large_item"), "left")
        .join(small, F.pmod("text_group", F.lit(bundles)) == F.col("item"), "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("large_shard", "to_shard").alias("shard"))
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(rows // (shards * ROWS_PER_CHUNK) + 1)))
    )
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    first = sharded.groupBy("shard", "chunk").count().withColumn("first_slot", F.coalesce(F.sum("count").over(before), F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32"))
    return sharded.withColumn("rank", rank).join(first.drop("count"), ["shard", "chunk"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - 1).alias("slot"),
    )


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """Put ``documents`` into 24 shards of near equal bytes."""
    sharded = assign_shards(read_texts(spark, root, "documents"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
