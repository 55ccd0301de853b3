"""Hard negatives for contrastive training, read from blocks with zone maps.

Vectors are ordered along a Hilbert curve and written as blocks of neighbours.  A
block's zone map holds the least and greatest value of each dimension.  Interval
arithmetic gives the range that an anchor's scores in a block can have, so an
anchor reads only the blocks that its windows of wanted scores reach into.

There are two searches: for an anchor's best rows of its own label, its positives, and
then for the rows of other labels whose scores lie in the window of each positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.text import stored

BLOCK_ROWS = 4096
CURVE_DIMENSIONS, CURVE_BITS = 6, 10
ANCHORS_AT_ONCE = 256
BLOCK = "block long, ids binary, labels binary, anchors binary, vectors binary, low array<double>, high array<double>"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of cell numbers, of ``bits`` bits each, on the Hilbert curve.

    From the highest bit down, the coordinates are turned the way the curve runs in
    the half they lie in; the Gray code of what remains is the place on the curve.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for k in range(len(x)):
            upper = (x[k] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[k]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[k] ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(1, bits):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for own in x:
            place = place << 1 | own >> bit & 1
    return place


def _matrix(vectors: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(vectors, "<f8").reshape(rows, -1)


def _longs(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<i8")


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers that fit in 64 bits."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that each anchor can have with a vector in each zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    slack = np.abs(anchors) @ np.maximum(np.abs(low), np.abs(high)).T * 1e-12
    return up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack


def _blocks(width: int, block_rows: int):
    """Packs rows in the order of the curve."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting, size = TaskContext.get().partitionId() << 32, [], 0

        def block(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("vec_id", kind="stable")
            vectors = np.zeros((len(rows), width))
            for own, vector in zip(vectors, rows["vector"]):
                own[:len(vector)] = vector
            packed = [rows[c].to_numpy().astype("<i8").tobytes() for c in ("vec_id", "label", "is_anchor")]
            return pd.DataFrame([[number, *packed, vectors.tobytes(), vectors.min(axis=0), vectors.max(axis=0)]],
                                columns=["block", "ids", "labels", "anchors", "vectors", "low", "high"])

        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            while size >= block_rows:
                rows = pd.concat(waiting)
                yield block(rows[:block_rows])
                number, waiting, size = number + 1, [rows[block_rows:]], size - block_rows
        if size:
            yield block(pd.concat(waiting))

    return run


def build_blocks(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of up to ``block_rows`` of ``vectors`` (vec_id, label, vector, is_anchor) along the curve.

    The curve runs through the dimensions in which the vectors differ most.
    """
    spread = (vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
              .agg(F.min("x"), F.max("x"), F.coalesce(F.var_pop("x"), F.lit(0.0)).alias("spread"))
              .orderBy(F.desc("spread"), "at").collect())  # one row for each dimension
    width = len(spread)
    spread = spread[:CURVE_DIMENSIONS]
    at = [row[0] for row in spread]
    low, high = (np.array([row[k] for row in spread]) for k in (1, 2))

    def place(points: pd.Series) -> pd.Series:
        values = np.array([[p[k] if k < len(p) else 0.0 for k in at] for p in points]).reshape(len(points), len(at))
        share = (values / 2 - low / 2) / np.maximum(high / 2 - low / 2, 1e-300)
        cells = np.clip(share * 2 ** CURVE_BITS, 0, 2 ** CURVE_BITS - 1)
        return pd.Series(hilbert_index(cells, CURVE_BITS) if at else np.zeros(len(points), np.int64))

    ordered = vectors.withColumn("place", F.pandas_udf(place, "long")("vector"))
    # Equal vectors are spread over blocks by their ids.
    return stored(ordered.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
                  .select("vec_id", "label", "is_anchor", "vector").mapInPandas(_blocks(width, block_rows), BLOCK))


def _best(scores: np.ndarray, wanted: np.ndarray, keep: int) -> np.ndarray:
    """Places of the highest wanted scores, earlier places first where they are equal."""
    found = np.flatnonzero(wanted)
    return found[np.argsort(-scores[found], kind="stable")[:keep]]


def _packs(positives: int):
    """The anchors of each block as a pack, with a window for the search for positives.

    An anchor's own block already gives a score that its last positive must reach.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, labels, own = _longs(row.ids), _longs(row.labels), np.flatnonzero(_longs(row.anchors))
                if not len(own):
                    continue
                vectors, windows = _matrix(row.vectors, len(ids)), []
                for place, anchor in enumerate(own):
                    scores = inner_products(vectors[anchor:anchor + 1], vectors)[0]
                    best = _best(scores, (labels == labels[anchor]) & (ids != ids[anchor]), positives)
                    least = scores[best[-1]] if len(best) == positives else np.iinfo(np.int64).min
                    windows.append((place, least, np.iinfo(np.int64).max, None, None))
                yield pd.DataFrame([[row.block, ids[own].tobytes(), labels[own].tobytes(), vectors[own].tobytes(), windows]],
                                   columns=["pack", "ids", "labels", "vectors", "windows"])

    return run


def _reaches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The blocks that any window of a pack of anchors reaches into."""
    for batch in batches:
        for pack, ids, vectors, windows, zones in batch[["pack", "ids", "vectors", "windows", "zones"]].itertuples(index=False):
            anchors = _matrix(vectors, len(_longs(ids)))
            place, least, most = (np.array([w[k] for w in windows], np.int64) for k in ("place", "least", "most"))
            low, high = (np.array([z[k] for z in zones]) for k in ("low", "high"))
            wanted = np.zeros(len(zones), bool)
            for at in range(0, len(place), ANCHORS_AT_ONCE):
                part = slice(at, at + ANCHORS_AT_ONCE)
                floor, top = score_bounds(anchors[place[part]], low, high)
                wanted |= ((floor <= most[part, None]) & (top >= least[part, None])).any(axis=0)
            yield pd.DataFrame({"pack": pack, "block": np.array([z["block"] for z in zones])[wanted]})


def _read_blocks(same_label: bool, keep: int):
    """The best rows of a block for each window of a pack."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, labels, anchors = _longs(row.ids), _longs(row.labels), _longs(row.anchor_ids)
                vectors, own = _matrix(row.vectors, len(ids)), _matrix(row.anchor_vectors, len(anchors))
                windows = sorted(row.windows, key=lambda w: w["place"])
                found, first, scores = [], 0, np.zeros((0, 0))
                for number, w in enumerate(windows):
                    place = w["place"]
                    if place >= first + len(scores):
                        first, scores = place, inner_products(own[place:place + ANCHORS_AT_ONCE], vectors)
                    score = scores[place - first]
                    wanted = (labels == _longs(row.anchor_labels)[place]) == same_label
                    wanted &= (ids != anchors[place]) & (score >= w["least"]) & (score <= w["most"])
                    best = _best(score, wanted, keep)
                    found.append((number, place, anchors[place], w["positive_id"], w["positive_score"], ids[best], score[best]))
                own = pd.DataFrame(found, columns=["window", "place", "anchor_id", "positive_id", "positive_score", "found_id", "score"])
                yield own.explode(["found_id", "score"]).dropna(subset="found_id").assign(pack=row.pack).astype(
                    dict.fromkeys(["positive_id", "positive_score", "found_id", "score"], "Int64"))

    return run


WINDOWS = "array<struct<place:int,least:long,most:long,positive_id:long,positive_score:long>>"
FOUND = "pack long, window long, place int, anchor_id long, positive_id long, positive_score long, found_id long, score long"


def _search(packs: DataFrame, blocks: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """The ``keep`` best rows, with their ``rank``, for each window of ``packs``.

    The anchors are a stated set of queries.  They meet the zone maps of all blocks, a
    thousand or so at a time, and then only the blocks that they need.
    """
    zones = (blocks.select("block", F.struct("block", "low", "high").alias("zone"))
             .groupBy(F.pmod(F.xxhash64("block"), F.lit(blocks.count() // 1024 + 1)).alias("part"))
             .agg(F.collect_list("zone").alias("zones")).select("zones"))
    needed = packs.crossJoin(zones).mapInPandas(_reaches, "pack long, block long")
    anchors = packs.select("pack", "windows", *[F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "vectors")])
    found = (needed.join(anchors, "pack").join(blocks.select("block", "ids", "labels", "vectors"), "block")
             .mapInPandas(_read_blocks(same_label, keep), FOUND))
    best = Window.partitionBy("pack", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90), scale: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hard negatives for every anchor of ``vectors`` (vec_id, label, embedding) and each of its positives.

    A score is the inner product of two vectors whose components are multiplied by
    ``scale`` and rounded down, so that scores are whole and ties exact.  An anchor's
    positives are the best ``positives`` other rows of its label.  For each of them the
    best ``negatives`` rows of other labels are given by ``rank`` whose score is between
    the two percentages ``window`` of the positive's score.  Of equal scores the smaller
    ``vec_id`` comes first.

    Rows without id, label or vector, and those with a component that is NULL, infinite
    or no number, take no part.  Missing last components count as zero.  Rows with an
    anchor's own id are never found for it; an anchor that occurs twice is answered
    twice.  Other columns are ignored.  Scores must fit in 64 bits.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", number))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    blocks = build_blocks(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"),
                                        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), block_rows)
    packs = stored(blocks.mapInPandas(_packs(positives), f"pack long, ids binary, labels binary, vectors binary, windows {WINDOWS}"))
    best = stored(_search(packs, blocks, True, positives))
    low, high = window
    score, hundred = F.col("score"), F.lit(100)
    rounded_down = lambda x: ((x - F.pmod(x, hundred)) / hundred).cast("long")
    wanted = best.select("pack", F.struct(
        "place", (-rounded_down(-score * low)).alias("least"), rounded_down(score * high).alias("most"),
        F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).alias("window")).where("window.least <= window.most")
    windows = wanted.groupBy("pack").agg(F.collect_list("window").alias("windows"))  # at most a block's rows
    found = _search(stored(packs.drop("windows").join(windows, "pack")), blocks, False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
