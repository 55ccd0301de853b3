"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the multiset of its five-word shingles.  BagMinHash gives it a
signature whose entries agree between two documents with the probability of
their weighted Jaccard similarity.  Documents that agree in a whole band of
entries are compared exactly, and those similar enough are linked into groups.

Documents with the same words are one to begin with, so copies cost nothing.
Each document first meets the first member of its band.  Where a band still holds
several groups after that, a search without gaps follows for its members.  All
shingles have one order, rare ones first.  Two texts that are similar enough share
one of the first shingles of both, so only those are joined, and the number of
pairs follows what texts have in common beyond a shared template.  The smallest text
with a shingle meets the others first, which unites most groups before all pairs
of those still apart are looked for.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.text import materialise, stored

SHINGLE = 5
BANDS, ROWS = 24, 5
COUNTERS = 1 << 22

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def shingle_counts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles and how often each occurs; none for under five words."""
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    crc = np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint64, len(words))
    runs = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        runs = _mix(runs * np.uint64(3) + _GOLDEN + crc[k:k + len(runs)])
    return np.unique(runs, return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int = BANDS * ROWS) -> np.ndarray:
    """The BagMinHash signatures of non-empty multisets, one row each.

    Weights are cut into the intervals [0, 1), [1, 2), [2, 4), [4, 8) and so on,
    each with its own Poisson process of points that carry a time, a place in
    the interval and an entry of the signature.  An element owns the points
    placed below its weight; an entry is the earliest time among them.  Only
    points up to the time by which every entry is likely filled are drawn, and
    later ones only where some entry is still open.
    """
    out = np.full((len(bags), size), np.inf)
    until = np.array([size * (math.log(size) + 3) / n.sum() for _, n in bags])
    todo = np.arange(len(bags))
    while len(todo):
        out[todo] = np.inf
        hashes, weight = (np.concatenate([bags[i][k] for i in todo]) for k in (0, 1))
        bag = np.repeat(todo, [len(bags[i][0]) for i in todo])
        levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
        level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
        bag, weight = np.repeat(bag, levels), np.repeat(weight, levels)
        seed = _mix(np.repeat(hashes, levels) + level.astype(np.uint64) * _GOLDEN)
        low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
        width = np.maximum(low, 1.0)
        time = np.zeros(len(seed))
        while len(seed):
            seed = _mix(seed + _GOLDEN)
            time = time - np.log(_uniform(seed)) / width
            live = time <= until[bag]
            seed, time, low, width, weight, bag = (x[live] for x in (seed, time, low, width, weight, bag))
            own = low + width * _uniform(_mix(seed ^ np.uint64(0x5851F42D4C957F2D))) < weight
            entry = (_mix(seed ^ np.uint64(0x14057B7EF767814F)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(out.reshape(-1), (bag * size + entry)[own], time[own])
        todo = todo[~np.isfinite(out[todo]).all(axis=1)]
        until[todo] *= 2
    return out


def band_keys(bags: list[tuple[np.ndarray, np.ndarray]]) -> list[list[int]]:
    """A hash per band of each multiset's signature; empty multisets have none."""
    filled = [i for i, (hashes, _) in enumerate(bags) if len(hashes)]
    keys: list[list[int]] = [[] for _ in bags]
    if filled:
        bits = signatures([bags[i] for i in filled]).view(np.uint64).reshape(len(filled), BANDS, ROWS)
        key = np.zeros((len(filled), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            key = _mix(key * np.uint64(3) + bits[:, :, row])
        for i, own in zip(filled, key.view(np.int64).tolist()):
            keys[i] = own
    return keys


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            some = batch.iloc[at:at + 200]
            words = [(text or "").lower().split() for text in some["text"]]
            yield pd.DataFrame({
                "doc_id": some["doc_id"].array,
                # The same hash of the text as it is that Spark's xxhash64 gives.
                "text_hash": np.array([42 if t is None else xxhash.xxh64_intdigest(t.encode(), 42) for t in some["text"]], np.uint64).view(np.int64),
                "content": [hashlib.md5(" ".join(w).encode()).digest() for w in words],
                "bands": band_keys([shingle_counts(w) for w in words])})


def _multiset(texts: pd.Series) -> pd.Series:
    """Shingle hashes and their counts, as bytes."""
    return texts.map(lambda t: b"".join(x.astype("<u8").tobytes() for x in shingle_counts((t or "").lower().split())))


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two multisets from ``_multiset``."""
    (x, n), (y, m) = (np.frombuffer(s, "<u8").reshape(2, -1) for s in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / max(1, int(n.sum() + m.sum()) - shared)


def _similarities(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype=float)


def groups_of(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is linked to over any number of ``links`` (a, b).

    Every round passes the smallest known root on to neighbours and then jumps
    to that root's own root, so chains shrink to a fraction in each round.
    """
    both = materialise(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = materialise(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("root")))
    total, rounds = None, 0
    while True:
        rounds += 1
        heard = both.join(roots, F.col("b") == F.col("id")).select(F.col("a").alias("id"), "root")
        near = heard.union(roots).groupBy("id").agg(F.min("root").alias("root"))
        jump = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        keep = stored if rounds % 4 == 0 else materialise
        roots = keep(near.join(jump, "root").select("id", F.least("root", "next").alias("root")))
        now = roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return roots
        total = now


def _verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs whose multisets are similar enough."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("bag").alias(f"bag_{x}"))
    alike = F.pandas_udf(_similarities, "double")("bag_a", "bag_b")
    return pairs.join(side("a"), "a").join(side("b"), "b").where(alike >= least).select("a", "b")


def _elements(bag: bytes) -> np.ndarray:
    """A hash for each element of a multiset from ``_multiset``, repeated ones told apart."""
    hashes, n = np.frombuffer(bag, "<u8").reshape(2, -1)
    n = n.astype(np.int64)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return _mix(np.repeat(hashes, n) + nth.astype(np.uint64) * _GOLDEN)


def _counter(elements: np.ndarray) -> np.ndarray:
    return (elements % np.uint64(COUNTERS)).astype(np.int64)


def _tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for bag in batch["bag"]:
            np.add.at(total, _counter(_elements(bag)), 1)
    used = np.flatnonzero(total)
    for at in range(0, len(used), 1 << 16):
        some = used[at:at + (1 << 16)]
        yield pd.DataFrame({"counter": some, "n": total[some]})


def of_different_groups(a: DataFrame, b: DataFrame, sized: bool = False) -> DataFrame:
    """Joins rows (element, root_a) and (element, root_b) of one element but different roots.

    Groups meet before their members do, so the many members that a group may have
    on an element never meet each other.  With ``sized``, rows also have a size and the
    largest size that they reach, and only those in reach of each other are joined.  A row
    meets a group only if some member could be in reach.
    """
    if not sized:
        a, b = (df.withColumns({f"size_{x}": F.lit(0), f"reach_{x}": F.lit(0)}) for df, x in ((a, "a"), (b, "b")))
    span = lambda df, x: df.groupBy("element", f"root_{x}").agg(
        F.min(f"size_{x}").alias(f"low_{x}"), F.max(f"size_{x}").alias(f"high_{x}"), F.max(f"reach_{x}").alias(f"far_{x}"))
    groups = (span(a, "a").join(span(b, "b"), "element")
              .where("root_a <> root_b AND low_a <= far_b AND low_b <= far_a")
              .select("element", "root_a", "root_b", "low_b", "far_b"))
    some = a.join(groups, ["element", "root_a"]).where("size_a <= far_b AND low_b <= reach_a").drop("low_b", "far_b")
    return some.join(b, ["element", "root_b"]).where("size_a <= reach_b AND size_b <= reach_a")


def first_elements(sets: DataFrame, least: float) -> DataFrame:
    """The first elements of each of ``sets`` (id, bag), with its size and ``reach``.

    Elements are ordered by how common they are, as told by counters that several
    may share; any fixed order gives all pairs, a good one gives few others.  If
    the first element that two sets share is at places i and j, they share at most
    the min(size - place) elements from there on.  That must reach the overlap that
    ``least`` asks for, so each set needs only its first elements.  ``reach`` is the
    largest size of a set that may be similar enough if this element is the first shared one.
    """
    tally = (sets.select("bag").mapInPandas(_tally, "counter int, n long").groupBy("counter")
             .agg(F.sum("n").alias("n")).where("n > 1").toArrow())
    common = np.zeros(COUNTERS, np.int64)
    common[tally["counter"].to_numpy()] = tally["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(common)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.iloc[at:at + 200]
                sizes, firsts = [], []
                for bag in some["bag"]:
                    elements = _elements(bag)
                    order = np.lexsort((elements, shared.value[_counter(elements)]))
                    sizes.append(len(order))
                    firsts.append(elements[order[:int(len(order) * (1 - least) + 1e-6) + 1]].view(np.int64))
                n = [len(x) for x in firsts]
                size, place = np.repeat(sizes, n), np.concatenate([np.arange(k) for k in n])
                yield pd.DataFrame({
                    "id": np.repeat(some["id"].to_numpy(), n), "size": size, "element": np.concatenate(firsts),
                    # With a small margin for rounding.
                    "reach": (size - place + 1e-6) * (1 + least) / least - size})

    return materialise(sets.select("id", "bag").mapInPandas(first, "id long, size long, element long, reach double"))


def _sides(first: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``first_elements`` as the smaller and as the larger set of a pair, with their present roots.

    The smaller set of a pair needs still fewer elements.
    """
    placed = first.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    side = lambda x: placed.select("element", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "root", "size", "reach")])
    return side("a").where("reach_a >= size_a"), side("b")


def _pairs(joined: DataFrame) -> DataFrame:
    ordered = F.struct("size_a", "id_a") < F.struct("size_b", "id_b")
    return joined.where(ordered).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def pairs_with_smallest(first: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs that may be similar enough, of the smallest set that has an element and each other one.

    There are no more of them than rows in ``first``, and their links unite most groups
    that belong together.
    """
    smaller, larger = _sides(first, roots)
    smallest = (smaller.groupBy("element").agg(F.min(F.struct("size_a", "id_a", "root_a", "reach_a")).alias("set"))
                .select("element", "set.*"))
    return _pairs(smallest.join(larger, "element").where("root_a <> root_b AND size_a <= reach_b AND size_b <= reach_a"))


def similar_pairs(first: DataFrame, roots: DataFrame) -> DataFrame:
    """All pairs of sets with different roots that may be similar enough."""
    return _pairs(of_different_groups(*_sides(first, roots), sized=True))


def near_duplicate_groups(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``group_id`` and ``is_first``.

    ``group_id`` is the smallest ``doc_id`` of the group.  Case and the kind of
    white space don't count.  Texts of fewer than five words, empty and NULL ones
    are grouped only with those of the same words.  Rows without ``doc_id`` are
    each alone, with a NULL ``group_id``.  ``is_first`` marks them and the rows that
    bear the group's id.
    """
    return _grouped(docs, least).select("doc_id", "group_id", "is_first")


def _grouped(docs: DataFrame, least: float) -> DataFrame:
    """The groups, with the ``text_hash`` of each row."""
    sketched = materialise(docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(
        _sketch, "doc_id long, text_hash long, content binary, bands array<long>"))
    contents = sketched.groupBy("content").agg(F.min("doc_id").alias("id"))
    leads = sketched.join(contents, (sketched.content == contents.content) & (F.col("id") == F.col("doc_id")), "left_semi")
    entries = leads.dropDuplicates(["content"]).select(
        F.col("doc_id").alias("id"), F.posexplode("bands").alias("band", "key"))
    # Whatever is alone in its band has nobody to meet there.
    buckets = entries.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    met = materialise(entries.join(buckets, ["band", "key"]).select("id", "first", F.xxhash64("band", "key").alias("bucket")))
    known = docs.select(F.col("doc_id").alias("id"), "text").join(met.select("id").distinct(), "id", "left_semi")
    sets = materialise(known.dropDuplicates(["id"]).select("id", F.pandas_udf(_multiset, "binary")("text").alias("bag")))

    with_first = met.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = materialise(_verified(with_first, sets, least))
    roots = groups_of(links)
    placed = met.select("id", "bucket").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    split = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = materialise(placed.join(split, "bucket", "left_semi").select("id").distinct())
    if not apart.isEmpty():
        first = first_elements(apart.join(sets, "id"), least)
        for pairs in (pairs_with_smallest, similar_pairs):
            found = materialise(_verified(pairs(first, roots), sets, least))
            if not found.isEmpty():
                links = links.union(found)
                roots = groups_of(links)
    grouped = (contents.join(roots, "id", "left")
               .select("content", F.coalesce("root", "id").alias("group_id")))
    nameless = docs.where("doc_id IS NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("doc_id").alias("group_id"), F.lit(True).alias("is_first"))
    return (sketched.select("doc_id", "text_hash", "content").join(grouped, "content")
            .select("doc_id", "text_hash", "group_id", (F.col("doc_id") == F.col("group_id")).alias("is_first")).union(nameless))


def keep_first(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents without those that repeat an earlier one, with all their columns.

    Rows without ``doc_id`` stay; of rows that repeat an id with the same text, one stays.
    The documents themselves are joined once.
    """
    row = ["doc_id", "text_hash"]
    marks = (_grouped(docs, least).groupBy(*row).agg(F.bool_or("is_first").alias("is_first"), F.count("*").alias("n"))
             .where("NOT is_first OR n > 1"))
    rows = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", F.xxhash64("text").alias("text_hash"))
    nth = F.row_number().over(Window.partitionBy(*row).orderBy(*row))
    kept = rows.join(marks, row, "left").withColumn("nth", nth).where("is_first IS NULL OR is_first AND nth = 1")
    return kept.select("document.*")
