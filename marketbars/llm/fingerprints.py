"""Near-duplicate documents by SimHash, searched through the bit counts of segments.

A text's fingerprint has 64 bits, each set if more than half of the hashes of its
four-word shingles have it.  Fingerprints that differ in at most ``RADIUS`` bits are
linked, and linked ones form components.

The bits are cut into segments of two.  Changing one bit changes one segment's
count by one, so the Manhattan distance between the counts of two fingerprints never
exceeds the number of bits they differ in.  Of four differing bits, the first half has
at most two or the second half at most one.  The counts of a half are a cell of
a grid.  Fingerprints are entered in their own cell and in its neighbours, and
any two that close in a half meet in a cell, where all their bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.near_duplicates import groups_of
from marketbars.llm.text import materialise

SHINGLE = 4
SEED = 42
RADIUS = 4
SEGMENTS = 16  # in each half, of two bits each
STEPS = 3 ** np.arange(SEGMENTS, dtype=np.int64)
# Cells with more fingerprints than this are searched without comparing all their pairs.
CROWD = 20_000


def fingerprint(text: str | None) -> int:
    """The SimHash of a text, 0 if it has no words; under four words count as one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(SHINGLE, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells that fingerprints are entered in, and the place of the fingerprint of each entry."""
    bits = np.unpackbits(prints.astype("<i8").view(np.uint8), bitorder="little")
    counts = bits.reshape(-1, 2, SEGMENTS, 2).sum(axis=3, dtype=np.int64)
    own = counts @ STEPS + np.array([0, 3 ** SEGMENTS])
    more = np.where(counts < 2, own[:, :, None] + STEPS, -1)
    fewer = np.where(counts > 0, own[:, :, None] - STEPS, -1)
    # One step up from either side is enough where at most one bit differs.
    fewer[:, 1] = -1
    entries = np.concatenate([own[:, :, None], more, fewer], axis=2).reshape(len(prints), -1)
    place, at = np.nonzero(entries >= 0)
    return entries[place, at], place


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= RADIUS


def _tree(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints within reach of each other, one for each but the first."""
    left = prints
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            found = _near(left, one)
            if found.any():
                waiting.extend(left[found])
                yield np.full(found.sum(), one), left[found]
                left = left[~found]


def _meet(cell: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
    """Links between fingerprints of the same cell, given in the order of cells."""
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    links = [(prints[:0], prints[:0])]
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
        links.extend(_tree(prints[start:start + size]))
    small = np.repeat(sizes <= 64, sizes)
    cell, prints = cell[small], prints[small]
    at, apart = np.arange(len(cell)), 1
    while len(at := at[at + apart < len(cell)]):
        at = at[cell[at] == cell[at + apart]]
        near = at[_near(prints[at], prints[at + apart])]
        links.append((prints[near], prints[near + apart]))
        apart += 1
    return pd.DataFrame({"a": np.concatenate([a for a, _ in links]), "b": np.concatenate([b for _, b in links])})


def _within_cells(crowd: int):
    """Turns entries in the order of cells into links; members of crowded cells are linked to themselves."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, prints, crowded = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for batch in chain(batches, [None]):
            if batch is None:
                yield _meet(cell, prints)
                return
            cell = np.concatenate([cell, batch["cell"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy()])
            if not len(cell):
                continue
            open_from = int(np.searchsorted(cell, cell[-1]))
            if crowded is not None or len(cell) - open_from > crowd:
                crowded = cell[-1] if crowded is None else crowded
                own = cell == crowded
                yield pd.DataFrame({"a": prints[own], "b": prints[own]})
                crowded = crowded if cell[-1] == crowded else None
                cell, prints = cell[~own], prints[~own]
                open_from = int(np.searchsorted(cell, cell[-1])) if len(cell) and crowded is None else len(cell)
            yield _meet(cell[:open_from], prints[:open_from])
            cell, prints = cell[open_from:], prints[open_from:]

    return run


def _around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All points at most half the radius away from each fingerprint."""
    one = np.uint64(1) << np.arange(64, dtype=np.uint64)
    i, j = np.triu_indices(64, 1)
    steps = np.concatenate([[np.uint64(0)], one, one[i] | one[j]]).view(np.int64)
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        for at in range(0, len(prints), 100):
            some = prints[at:at + 100]
            yield pd.DataFrame({"point": (some[:, None] ^ steps).reshape(-1), "b": np.repeat(some, len(steps))})


def links_between(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that join all of the distinct ``fingerprint`` values that are close enough.

    Not every close pair has a link of its own, but any two of them are joined by
    links.  Cells of more than ``crowd`` fingerprints are never held in memory.  Their
    members go to all points within half the radius instead, as two fingerprints are
    close exactly if they share such a point.  That work grows with the number of
    fingerprints and not with that of pairs.
    """
    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell, place = cells(batch["fingerprint"].to_numpy())
            yield pd.DataFrame({"cell": cell, "fingerprint": batch["fingerprint"].to_numpy()[place]})

    met = materialise(prints.mapInPandas(enter, "cell long, fingerprint long")
                      .repartition("cell").sortWithinPartitions("cell")
                      .mapInPandas(_within_cells(crowd), "a long, b long"))
    links = met.where("a <> b")
    crowded = met.where("a = b").select(F.col("a").alias("fingerprint")).distinct()
    if crowded.isEmpty():
        return links
    points = crowded.mapInPandas(_around, "point long, b long")
    shared = points.groupBy("point").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last")
    return links.union(points.join(shared, "point").where("a <> b").select("a", "b").distinct())


def fingerprint_components(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` in hexadecimal and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over any number of
    links, NULL if no reachable row has one.  A-Z count as lower case, and words end at
    ASCII white space.  NULL, empty and blank texts have fingerprint zero and are linked
    like all others.  Repeated rows share their component; other columns are ignored.
    """
    prints = materialise(docs.select("doc_id", F.pandas_udf(
        lambda texts: texts.map(fingerprint).astype("int64"), "long")("text").alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = groups_of(links_between(distinct.select("fingerprint"), crowd))
    rooted = (distinct.join(roots, F.col("fingerprint") == F.col("id"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rooted.join(components, "root").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
