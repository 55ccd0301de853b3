"""Removes passages that occur earlier in the corpus, byte by byte.

A byte goes if it lies in a string of 100 bytes that also starts earlier.  Equal
strings are brought together by anchors: of all 48-byte grams in a window of 100
bytes, the one with the smallest hash is the window's anchor, and equal windows
have equal anchors in equal places.  Where the whole surroundings of an anchor
equal earlier ones, told by their hash, they are repeats and need no closer look.
Only the first of each kind of surroundings is collected, and only if its anchor
has several kinds.  Each batch of them is sorted into a Burrows-Wheeler
transform, on which common prefixes are derived by increasing length: extending
every boundary between suffixes backward by one byte gives the boundaries of the
next length.  What has no boundary after 99 steps shares 100 bytes.

Copies of whole texts are settled beforehand, so each text takes part once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketbars.llm.text import materialise

LENGTH = 100
GRAM = 48
REACH = LENGTH - GRAM  # an anchor lies at most so far behind its window's start
BATCH_BYTES = 1 << 17  # what sorting suffixes needs then fits a processor's cache


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _sliding(f, values: np.ndarray, width: int) -> np.ndarray:
    """``f`` over each run of ``width`` values, from two shorter runs that may overlap."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = f(values[:-step], values[step:])
        have += step
    return values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are the smallest of some window."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    h = _sliding(lambda a, b: _mix(a * np.uint64(3) + b), h, GRAM)
    least = _sliding(np.minimum, h, REACH + 1)
    edge = np.zeros(REACH, np.uint64)
    chosen = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), REACH + 1) == h)
    return chosen, h[chosen].view(np.int64)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all rotations of ``text`` in order, by doubling the compared length."""
    key, step = text.astype(np.int64), 7
    for k in range(1, step):
        key = key << 8 | np.roll(text, -k)
    while True:
        order = np.argsort(key)
        rank = np.empty(len(text), np.int64)
        rank[order] = ranks = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
        if ranks[-1] == len(text) - 1 or step >= len(text):
            return order
        key = rank << 32 | np.roll(rank, -step)
        step *= 2


def shared_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each rotation shares ``length`` bytes with the one before it in order."""
    last = text[order - 1]
    by_last = np.argsort(last, kind="stable")  # row r of the order is row by_last[r] extended backward
    bound = np.zeros(len(text), np.int32)
    fresh = np.r_[True, last[by_last][1:] != last[by_last][:-1]]
    bound[fresh] = 1
    rest = np.flatnonzero(~fresh)
    above, below = by_last[rest - 1], by_last[rest]
    for _ in range(length - 1):
        passed = np.cumsum(bound, dtype=np.int32)
        split = passed.take(below) > passed.take(above)
        if split.any():
            bound[rest[split]] = 1
            rest, above, below = rest[~split], above[~split], below[~split]
        else:  # without a new boundary, no later step has one either
            break
    shared = np.zeros(len(text), bool)
    shared[rest] = True
    return shared


def later_windows(strings: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of 100 bytes that also start earlier, as string and offset.

    ``owners`` has the text's rank and the place in it for each string's start.
    """
    sizes = np.array([len(s) for s in strings])
    text = np.frombuffer(b"\xff".join(strings) + b"\xfe", np.uint8)
    begin = np.cumsum(sizes + 1) - sizes - 1
    order = suffix_order(text)
    shared = shared_prefixes(text, order, LENGTH)
    own = np.searchsorted(begin, order, side="right") - 1
    offset = order - begin[own]
    inside = offset <= sizes[own] - LENGTH
    # Rows that share 100 bytes are neighbours; a row outside has a separator in its prefix.
    group = np.cumsum(~shared)[inside]
    own, offset = own[inside], offset[inside]
    start = owners[own, 0] << 40 | owners[own, 1] + offset
    first = np.full(group.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, group, start)
    later = start > first[group]
    return own[later], offset[later]


def _spans(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated stretches in the surroundings of some anchors, all different ones of each anchor given."""
    rank = pd.factorize(pd.MultiIndex.from_frame(rows[["doc_id", "text_id"]]), sort=True)[0]
    own, offset = later_windows(list(rows["around"]), np.stack([rank, rows["start"]], axis=1).astype(np.int64))
    order = np.lexsort([offset, own])
    own, offset = own[order], offset[order]
    fresh = np.flatnonzero(np.r_[True, (np.diff(own) != 0) | (np.diff(offset) > LENGTH)][:len(own)])
    last = np.r_[fresh[1:], len(own)][:len(fresh)] - 1
    at = rows.iloc[own[fresh]]
    start = at["start"].to_numpy()
    return pd.DataFrame({"text_id": at["text_id"].to_numpy(), "a": start + offset[fresh], "b": start + offset[last] + LENGTH})


def _batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches that keep the rows of an anchor together, from parts sorted by anchor."""
    held, size = [], 0
    for part in (rows.iloc[at:at + 500] for rows in parts for at in range(0, len(rows), 500)):
        held.append(part)
        size += int(part["around"].str.len().sum())
        last = part["anchor"].iloc[-1]
        if size >= BATCH_BYTES and held[0]["anchor"].iloc[0] != last:
            rows = pd.concat(held, ignore_index=True)
            full = rows["anchor"] != last
            yield _spans(rows[full])
            held = [rows[~full]]
            size = int(held[0]["around"].str.len().sum())
    if held:
        yield _spans(pd.concat(held, ignore_index=True))


def _around(place: int) -> slice:
    """All windows that can have their anchor at ``place``."""
    return slice(max(0, place - REACH), place + LENGTH)


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            some = batch.iloc[at:at + 500]
            found = [anchors(text) for text in some["bytes"]]
            kinds = [xxhash.xxh3_64_intdigest(text[_around(place)]) for text, (places, _) in zip(some["bytes"], found)
                     for place in places.tolist()]
            sizes = [len(places) for places, _ in found]
            yield pd.DataFrame({"owner": np.repeat(some["owner"].to_numpy(), sizes),
                                "text_id": np.repeat(some["text_id"].to_numpy(), sizes),
                                "place": np.concatenate([p for p, _ in found]), "anchor": np.concatenate([h for _, h in found]),
                                "kind": np.array(kinds, np.uint64).view(np.int64)})


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["doc_id", "text_id", "anchor", "start", "around"]
    for batch in batches:
        rows = []
        for owner, text_id, text, met in batch[["owner", "text_id", "bytes", "met"]].itertuples(index=False):
            for m in met:
                if not m["copied"]:
                    around = _around(m["place"])
                    rows.append((owner, text_id, m["anchor"], around.start, text[around]))
            if len(rows) >= 20_000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)


def _cut(texts: pd.Series, met: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, places, own in zip(texts, met, spans):
        gone = [(s["a"], s["b"]) for s in own] if own is not None else []
        copied = [_around(m["place"]) for m in places if m["copied"]] if places is not None else []
        kept, at, removed, runs = hashlib.sha256(), 0, 0, 0
        for a, b in sorted(gone + [(c.start, min(c.stop, len(text))) for c in copied]):
            if a > at or not runs:
                kept.update(text[at:a])
                runs += 1
                at = a
            removed += max(0, b - at)
            at = max(at, b)
        kept.update(text[at:])
        rows.append((len(text), removed, runs, kept.hexdigest()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many repeat earlier ones, in how many runs, and what is left as SHA-256.

    Earlier means a smaller ``doc_id``, or an earlier place in the same text; a
    NULL ``doc_id`` comes last.  Of equal texts the one with the smallest id is
    judged, and all others count as its copies; rows that repeat both are judged
    alike.  NULL texts are empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    last = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    rows = docs.select("doc_id", last.alias("rank"), text.alias("bytes"), F.unhex(F.md5(text)).alias("text_id"))
    # Each text is shuffled once: that exchange serves all three uses below, as
    # long as they read the same columns and tests for NULL.
    texts = rows.where((F.octet_length("bytes") >= LENGTH) & F.col("text_id").isNotNull()).groupBy("text_id").agg(
        F.min("rank").alias("owner"), F.first("bytes").alias("bytes"))
    places = texts.select("owner", "text_id", "bytes").mapInPandas(
        _find_anchors, "owner long, text_id binary, place int, anchor long, kind long")
    alike, same = Window.partitionBy("anchor", "kind").orderBy("owner", "text_id", "place"), Window.partitionBy("anchor")
    met = (places.withColumn("copied", F.row_number().over(alike) > 1)
           .withColumn("several", F.min("kind").over(same) != F.max("kind").over(same)).where("copied OR several")
           .groupBy("text_id").agg(F.collect_list(F.struct("place", "anchor", "copied")).alias("met")))
    around = texts.join(met, "text_id").select("owner", "text_id", "bytes", "met").mapInPandas(
        _surroundings, "doc_id long, text_id binary, anchor long, start long, around binary")
    spans = (around.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_batches, "text_id binary, a long, b long")
             .groupBy("text_id").agg(F.collect_list(F.struct("a", "b")).alias("spans")))
    cut = F.pandas_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    judged = materialise(texts.join(met, "text_id", "left").join(spans, "text_id", "left")
                         .select("text_id", "owner", cut("bytes", "met", "spans").alias("cut"))
                         .select("text_id", "owner", "cut.*").drop("n_bytes"))

    every = rows.select("doc_id", "rank", "text_id", F.octet_length("bytes").cast("long").alias("n_bytes"),
                        F.sha2("bytes", 256).alias("whole")).join(judged, "text_id", "left")
    pick = lambda short, copied, name: (F.when(F.col("owner").isNull(), short)
                                        .when(F.col("owner") != F.col("rank"), copied).otherwise(F.col(name)).alias(name))
    return every.select(
        "doc_id", "n_bytes", pick(F.lit(0).cast("long"), F.col("n_bytes"), "n_removed"),
        pick(F.lit(0).cast("long"), F.lit(1).cast("long"), "n_spans"),
        pick(F.col("whole"), F.sha2(F.lit("").cast("binary"), 256), "kept_sha256"))
