"""Uniform shuffle of a corpus into shards of exactly equal row counts.

Every input partition holds some rows and every shard has a fixed capacity.
How many rows go from each partition to each shard is drawn from the
hypergeometric distribution that a full random shuffle would give.  The rows of
a partition are then permuted locally and dealt out by those counts, and
permuted again inside their shard.  Only ids, sizes and checksums move.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketbars.llm.text import materialise

OVERHEAD_BYTES = 8
PLACE_BITS = 33  # monotonically_increasing_id() keeps the row's place in its low bits


def draw_hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement are good.

    Inverts the distribution outwards from its mode, so the work grows with the
    standard deviation only.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    log_choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    p_mode = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode)
                      - log_choose(good + bad, draws))
    left = rng.random() - p_mode
    down, p_down, up, p_up = mode, p_mode, mode, p_mode
    while left > 0 and (down > low or up < high):
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
    return mode


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows from each partition to each shard; shard totals differ by one at most."""
    rng = random.Random(seed)
    total = sum(partition_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in partition_rows:
        line, rest = [], sum(room)
        for s in range(shards):
            rest -= room[s]
            n = draw_hypergeometric(rng, room[s], rest, rows)
            line.append(n)
            rows -= n
            room[s] -= n
        matrix.append(line)
    return matrix


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 20, rows_per_block: int = 10_000) -> DataFrame:
    """One row per document: its size, checksum, shard and gapless slot in it.

    A NULL text has no bytes and the checksum of an empty one.  Repeated rows
    are dealt out one by one, like any others.  The driver handles one count
    per input partition and shard.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = (rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
            .sortWithinPartitions("draw", "doc_id", "text_crc32")
            .withColumn("place", F.monotonically_increasing_id()))
    rows = materialise(rows.select(
        "doc_id", "size", "text_crc32", F.shiftright("place", PLACE_BITS).alias("partition"),
        F.col("place").bitwiseAND((1 << PLACE_BITS) - 1).alias("place")))
    counts = rows.groupBy("partition").count().orderBy("partition").collect()
    total = sum(r["count"] for r in counts)
    matrix = communication_matrix([r["count"] for r in counts], shards, seed)
    ends = [(r["partition"], [sum(line[:s + 1]) for s in range(shards)]) for r, line in zip(counts, matrix)]
    ends = spark.createDataFrame(ends, "partition long, ends array<long>")

    blocks = max(1, math.ceil(total / shards / rows_per_block))
    dealt = (rows.join(ends, "partition")
             .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("place"))))
             .withColumn("draw", F.xxhash64(F.lit(seed + 1), "partition", "place"))
             .withColumn("block", F.pmod(F.xxhash64(F.lit(seed + 2), "partition", "place"), F.lit(blocks)))
             .drop("ends"))
    sizes = dealt.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "block").orderBy("draw", "partition", "place")
    return (dealt.withColumn("rank", F.row_number().over(inside) - 1)
            .join(offsets, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("rank")).alias("slot")))
