"""Shards of nearly equal size, cut at sampled splitters of an ordered key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefspark.session import checkpointed

#: Most ranges that the splitters form; larger tables subdivide their ranges.
MAX_RANGES = 512
#: Bytes that one range should hold; larger ones are subdivided.
RANGE_BYTES = 256 << 20


def _range_of(key: Column, splitters: list, first: int = 0) -> Column:
    """Number of splitters at or below the key, by bisection."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    return (F.when(key < F.lit(splitters[mid]), _range_of(key, splitters[:mid], first))
            .otherwise(_range_of(key, splitters[mid + 1:], first + mid + 1)))


def balanced_shards(docs: DataFrame, n_shards: int = 40, per_range: int = 200, seed: int = 7,
                    range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with its shard and its slot in the shard.

    A row's size is its text's UTF-8 bytes plus 16. About `per_range` keys for
    each range are drawn with odds in proportion to size; their quantiles split
    the key into ranges, and ranges that turn out overfull are subdivided by a
    hash. Summing sizes within ranges, and then over the ranges, gives each row's
    place on one line of bytes, which is cut into `n_shards` equal stretches. So
    two shards differ by less than two documents' sizes.

    A null text has no bytes, null ids come first, repeated rows count each and
    an empty table gives an empty result. Texts are read once and never moved.
    """
    text = F.coalesce("text", F.lit(""))
    facts = checkpointed(docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                                     F.crc32(text).alias("text_crc32")))
    total = facts.agg(F.sum("size")).first()[0] or 1
    n_ranges = min(MAX_RANGES, max(n_shards, -(-total // range_bytes)))
    rate = F.col("size") * (per_range * n_ranges / total)
    uniform = F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    sample = facts.where(uniform < rate).select("doc_id", F.greatest(F.lit(1), F.round(rate)).cast("long").alias("w"))
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    splitters = sample.agg(F.percentile("doc_id", quantiles, F.col("w"))).first()[0] if quantiles else None
    splitters = sorted({int(x) for x in splitters or []})
    ranged = facts.withColumn("range", F.coalesce(_range_of(F.col("doc_id"), splitters), F.lit(0)))

    parts = ranged.groupBy("range").agg(F.ceil(F.sum("size") / range_bytes).alias("parts"))
    place = F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit(seed + 1)), "parts")
    ranged = ranged.join(F.broadcast(parts), "range").withColumn("part", place)  # at most MAX_RANGES rows

    bins = ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))

    within = Window.partitionBy("range", "part").orderBy("doc_id", "size", "text_crc32")
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    placed = (ranged.withColumn("end", F.sum("size").over(upto)).withColumn("nth", F.row_number().over(within))
              .join(bins, ["range", "part"])
              .withColumn("middle", F.col("bytes_before") + F.col("end") - F.col("size") / 2)
              .withColumn("shard", F.least(F.floor(F.col("middle") / F.lit(total) * n_shards),
                                           F.lit(n_shards - 1)).cast("int"))
              .withColumn("index", F.col("rows_before") + F.col("nth") - 1))
    placed = checkpointed(placed.select("doc_id", "size", "text_crc32", "shard", "index"))
    starts = placed.groupBy("shard").agg(F.min("index").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("index") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
