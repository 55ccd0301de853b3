"""Finds documents that hold passages of benchmark items.

Documents are compared with an item in windows of the item's own length.  Every
window gets a 64-bit SimHash of its word shingles, and an index over four
16-bit blocks finds all items within the search radius: if two fingerprints
differ in at most 15 bits, one of their blocks differs in at most three, and
the index lists every such variant of each item's blocks.  What it finds is
then compared exactly, by the overlap of the shingles with their counts.

A window that shares no shingle with any item has similarity 0, so only windows
aligned with a shared shingle are fingerprinted.

Arrays are exploded with the ``outer`` functions: the others make Spark push a
test for empty arrays below the projections, which computes the hashes of a text
again for each of its words.  Items are stored for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.text import materialise, plain_words, with_shingles

SHINGLE = 5
BLOCKS, BLOCK_BITS = 4, 16
RADIUS = 15
BROADCAST_ROWS = 600_000


def simhash(hashes: Column) -> Column:
    """Bit b is set where most shingle hashes have it; repeated shingles count each time."""
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda bits, b: F.when(
            2 * F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1)) > F.size(hashes),
            bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))).otherwise(bits))


def blocks(fingerprint: Column) -> list[Column]:
    return [F.shiftrightunsigned(fingerprint, BLOCK_BITS * k).bitwiseAND((1 << BLOCK_BITS) - 1)
            for k in range(BLOCKS)]


def overlap(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays, each value weighing as often as it occurs."""
    times = lambda values, x: F.size(F.filter(values, lambda y: y == x))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda total, x: total + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def _hashed_words(text: Column) -> Column:
    return F.transform(plain_words(text), lambda w: F.xxhash64(w))


def _items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", _hashed_words(F.col("text")).alias("hashes"))
    items = with_shingles(items.withColumn("n_words", F.size("hashes")), SHINGLE, name="item_shingles").drop("hashes")
    return materialise(items.withColumn("item_print", simhash(F.col("item_shingles")))
                       .where(F.col("n_words") >= SHINGLE))


def _beside(df: DataFrame, rows: int) -> DataFrame:
    """Sends a table of known length to every task if it is short, and has it sorted and merged otherwise.

    Spark's own estimate takes arrays for single values, so tables made from them look far too small.
    """
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df.hint("merge")


def _identity() -> Column:
    """Tells rows apart even where ids repeat or are missing."""
    return F.xxhash64("doc_id", "text")


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per matching window: document, item, first word, length and similarity.

    Case and punctuation don't count.  Items of fewer than five words have no
    shingle and match nothing, as do NULL and empty texts.  ``row_hash``
    identifies the row of ``docs``; repeated rows are reported once.
    """
    items = _items(benchmark)
    n_items, n_shingles = items.agg(F.count("*"), F.coalesce(F.sum(F.size("item_shingles")), F.lit(0))).first()
    anchors = items.select("n_words", F.posexplode_outer("item_shingles").alias("item_place", "shingle")).distinct()
    hashed = docs.select("doc_id", _identity().alias("row_hash"), _hashed_words(F.col("text")).alias("hashes"))
    placed = (with_shingles(hashed, SHINGLE)
              .select("doc_id", "row_hash", F.size("hashes").alias("text_words"),
                      F.posexplode_outer("shingles").alias("place", "shingle")))
    # A window may stick out of a short text: it then holds what the text has.
    windows = (placed.join(_beside(anchors, n_shingles), "shingle")
               .select("doc_id", "row_hash", "n_words",
                       F.greatest(F.lit(0), F.least(F.col("place") - F.col("item_place"),
                                                    F.col("text_words") - F.col("n_words"))).alias("start"))
               .distinct()
               .groupBy("doc_id", "row_hash").agg(F.collect_set(F.struct("start", "n_words")).alias("windows")))
    texts = docs.select(_identity().alias("row_hash"), "text").join(
        windows, "row_hash").dropDuplicates(["row_hash"])
    texts = with_shingles(texts.withColumn("hashes", _hashed_words(F.col("text"))), SHINGLE)
    prints = (texts.select("doc_id", "row_hash", F.explode_outer(F.transform("windows", lambda w: F.struct(
                  w["start"].alias("start"), w["n_words"].alias("n_words"),
                  F.slice("shingles", w["start"] + 1, w["n_words"] - SHINGLE + 1).alias("shingles")))).alias("w"))
              .select("doc_id", "row_hash", "w.*")
              .withColumn("fingerprint", simhash(F.col("shingles")))
              .withColumn("blocks", F.array(*blocks(F.col("fingerprint"))))
              .select("*", F.posexplode_outer("blocks").alias("block", "value")).drop("blocks"))

    near = [x for x in range(1 << BLOCK_BITS) if x.bit_count() <= RADIUS // BLOCKS]
    index = (items.select("item_id", "item_print", F.posexplode_outer(F.array(*blocks(F.col("item_print")))).alias("block", "own"))
             .select("item_id", "item_print", "block", "own", F.explode_outer(F.lit(near)).alias("flips"))
             .select("item_id", "item_print", "block", F.col("own").bitwiseXOR(F.col("flips")).alias("value")))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS
    found = (prints.join(_beside(index, n_items * BLOCKS * len(near)), ["block", "value"]).where(close)
             .dropDuplicates(["row_hash", "start", "n_words", "item_id"])
             .join(_beside(items.select("item_id", "item_shingles"), n_shingles), "item_id")
             .withColumn("similarity", overlap(F.col("shingles"), F.col("item_shingles")))
             .where(F.col("similarity") >= similarity))
    return found.select("doc_id", "row_hash", "item_id", "start", "n_words", "similarity")


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document that holds a passage: the items found in it, and the best similarity."""
    return (find_passages(docs, benchmark, similarity).groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                 F.max("similarity").alias("similarity")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), _identity().alias("row_hash"))
    found = find_passages(docs, benchmark, similarity).select("row_hash").distinct()
    return rows.join(found, "row_hash", "left_anti").select("document.*")
