"""Scores texts with a byte model by partial matching, beside a word-frequency baseline.

The model is a trie of byte contexts.  It predicts each byte from the longest
context before it that the corpus has; a byte not seen there is predicted by an
escape to the context shortened by its oldest byte, and so on down to a uniform
choice.  Each time the bytes that the longer context would have predicted itself
are left out.  Counts cover the whole corpus.

The trie grows with the corpus, so no task holds all of it.  Paths of up to
``SHARED`` bytes of context are few and go to every task.  Longer ones are dealt out
by the ``SHARED + 1`` bytes before the last, as all that a byte's prediction needs
besides has these in common.  The distinct grams of a chunk of texts travel in one
packed block for each such branch, and their probabilities return in the same order.

The baseline needs the corpus count of every word of every text.  Tasks number
the words of a chunk, only the distinct words of a chunk travel to be
counted, and the counts return to the chunk's texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketbars.llm.text import materialise

# UTF-8 never uses these bytes: the first stands before each text, the other ends it.
BEFORE, END = b"\xfe", b"\xff"
CONTEXT, SHARED = 5, 2
BRANCH_BYTES = 8 << 20
BATCH_BYTES = 8 << 20
CHUNK_BYTES = 32 << 20
END_WORD = b""


def grams(text: bytes) -> np.ndarray:
    """Each byte of the text, and its end, as the low byte below its context."""
    b = np.frombuffer(BEFORE * CONTEXT + text + END, np.uint8).astype(np.uint64)
    out = b[:len(text) + 1].copy()
    for k in range(1, CONTEXT + 1):
        out = out << np.uint64(8) | b[k:k + len(out)]
    return out


def _bytes(text: str | None) -> bytes:
    return (text or "").encode()


def _shorter(keys: np.ndarray, context: int) -> np.ndarray:
    """The grams with only ``context`` bytes before the last."""
    return keys & np.uint64((1 << 8 * (context + 1)) - 1)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(values, first) if len(keys) else values


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is among the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ByteModel:
    """log10 probabilities of bytes by partial matching, from counts of grams.

    With ``shorter``, a model of shorter contexts, only levels beyond its own are built.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, longest: int = CONTEXT,
                 shorter: ByteModel | None = None) -> None:
        self.levels = list(shorter.levels) if shorter else []
        for context in range(len(self.levels), longest + 1 if len(keys) else 0):
            own, n = _sums(_shorter(keys, context), counts)
            lower = 10.0 ** self.log_probabilities(_shorter(own, context - 1) if context else own)
            contexts, total = _sums(own >> np.uint64(8), n)
            _, kinds = _sums(own >> np.uint64(8), np.ones(len(own), np.int64))
            _, taken = _sums(own >> np.uint64(8), lower)
            # Where all possible bytes have been seen, there is nothing left to escape to.
            left = np.maximum(1 - taken, 0)
            kinds = np.where(left > 1e-9, kinds, 0)
            place, _ = _find(contexts, own >> np.uint64(8))
            escape = np.log10(np.maximum(kinds / (total + kinds) / np.maximum(left, 1e-9), 1e-30))
            self.levels.append((own, np.log10(n / (total + kinds)[place]), contexts, escape))

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Of each gram's last byte after its context, with the levels built so far."""
        out = np.zeros(len(keys))
        todo = np.arange(len(keys))
        for context, (own, value, contexts, escape) in reversed(list(enumerate(self.levels))):
            wanted = _shorter(keys[todo], context)
            at, found = _find(own, wanted)
            out[todo[found]] += value[at[found]]
            todo, wanted = todo[~found], wanted[~found]
            at, found = _find(contexts, wanted >> np.uint64(8))
            out[todo[found]] += escape[at[found]]
        out[todo] -= np.log10(256)
        return out


class GramCounts:
    """Distinct grams of the texts added, and how often each occurs in those to learn from."""

    def __init__(self, context: int = CONTEXT) -> None:
        self.context, self.waiting, self.size = context, {True: [], False: []}, 0
        self.keys, self.n = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, text: bytes, learned: bool = True) -> None:
        self.waiting[learned].append(_shorter(grams(text), self.context))
        self.size += len(text) + 1
        if self.size >= BATCH_BYTES:
            self.merge()

    def merge(self) -> None:
        for learned, waiting in self.waiting.items():
            if waiting:
                keys, n = np.unique(np.concatenate(waiting), return_counts=True)
                self.keys, self.n = _sums(np.concatenate([self.keys, keys]), np.concatenate([self.n, n * learned]))
        self.waiting, self.size = {True: [], False: []}, 0


def learn(docs: DataFrame, context: int = CONTEXT) -> ByteModel:
    """The model after all texts of ``docs``, with contexts of up to ``context`` bytes, in one piece."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = GramCounts(context)
        for batch in batches:
            for text in batch["text"]:
                counts.add(_bytes(text))
        counts.merge()
        yield pd.DataFrame({"gram": counts.keys.astype(np.int64), "n": counts.n})

    found = (docs.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .toArrow())
    return ByteModel(found["gram"].to_numpy().astype(np.uint64), found["n"].to_numpy(), context)


def _pack_grams(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Sorted grams, as the bytes of their steps place by place, and a value of four bytes for each."""
    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return zlib.compress(steps.T.tobytes() + values.tobytes(), 1)


def _unpack_grams(packed: bytes, kind: str) -> tuple[np.ndarray, np.ndarray]:
    packed = zlib.decompress(packed)
    n = len(packed) // 12
    steps = np.frombuffer(packed, np.uint8, 8 * n).reshape(8, n).T.copy().view(np.uint64)[:, 0]
    return np.cumsum(steps, dtype=np.uint64), np.frombuffer(packed, kind, offset=8 * n)


def _blocks(counts: GramCounts, branches: int) -> Iterator[tuple[int, bytes]]:
    """The grams and their counts, in a block for each branch of the trie that has any."""
    before = _shorter(counts.keys >> np.uint64(8), SHARED)
    branch = (before * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(branches)
    order = np.argsort(branch, kind="stable")
    starts = np.flatnonzero(np.diff(branch[order], prepend=np.uint64(branches)))
    for own in np.split(order, starts[1:]):
        yield int(branch[own[0]]), _pack_grams(counts.keys[own], counts.n[own].astype("<u4"))


def gram_probabilities(blocks: DataFrame, shared: ByteModel) -> DataFrame:
    """The log10 probabilities of the grams in ``blocks`` (chunk, branch, grams), for each block in its order.

    The blocks of a branch hold all counts that its probabilities depend on.
    """
    known = blocks.sparkSession.sparkContext.broadcast(shared)

    def branch(rows: pd.DataFrame) -> pd.DataFrame:
        found = [_unpack_grams(packed, "<u4") for packed in rows["grams"]]
        keys, n = _sums(np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found]).astype(np.int64))
        value = ByteModel(keys[n > 0], n[n > 0], shorter=known.value).log_probabilities(keys).astype("<f4")
        return pd.DataFrame({"chunk": rows["chunk"], "grams": [_pack_grams(k, value[np.searchsorted(keys, k)]) for k, _ in found]})

    return blocks.groupBy("branch").applyInPandas(branch, "chunk long, grams binary")


def _add_up(values: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
    """The score of each of a chunk's texts, from the probabilities of the chunk's grams."""
    found = [_unpack_grams(packed, "<f4") for packed in values["grams"]]
    keys, value = np.concatenate([k for k, _ in found]), np.concatenate([v for _, v in found]).astype(float)
    order = np.argsort(keys)
    keys, value = keys[order], value[order]
    scores = [float(value[np.searchsorted(keys, grams(zlib.decompress(text)))].sum()) for text in docs["packed"]]
    return docs[["chunk", "doc_id", "held_out", "bag"]].astype({"doc_id": "Int64"}).assign(score=scores)


def _pack(words: np.ndarray) -> bytes:
    return zlib.compress(np.stack(np.unique(words, return_counts=True)).astype("<u4").tobytes(), 1)


def _weigh(words: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
    """Sums over the words of a chunk's texts; the last row has the chunk's share of the totals."""
    count = np.zeros(len(words), np.int64)
    count[words["place"].to_numpy()] = words["total"].to_numpy()
    weight = np.log10(count + 0.5)
    rows = []
    for doc_id, held_out, score, bag in docs[["doc_id", "held_out", "score", "bag"]].itertuples(index=False):
        ids, times = np.frombuffer(zlib.decompress(bag), "<u4").reshape(2, -1).astype(np.int64)
        rows.append((doc_id, held_out, score, times.sum(), times[count[ids] > 0].sum(), times @ weight[ids], None, None))
    rows.append((None, None, None, None, None, None, words["n"].sum(), (words["first"] & (words["total"] > 0)).sum()))
    return pd.DataFrame(rows, columns=["doc_id", "held_out", "score", "n_tokens", "n_known", "weight", "tokens", "kinds"]).astype(
        {"doc_id": "Int64", "n_tokens": "Int64", "n_known": "Int64", "tokens": "Int64", "kinds": "Int64"})


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores every text after learning from those that are not ``held_out``.

    ``score`` is the byte model's log10 probability of the text, ``base_score``
    that of its words and end by their smoothed frequency.  Words are lower-cased
    in ASCII and split at ASCII white space.  NULL texts count as empty: they
    have only an end.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    shared = learn(docs.where("NOT held_out"), SHARED)
    branches = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BRANCH_BYTES + 1

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << 24
        vocabulary, learned, rows, size, counts = {END_WORD: 0}, [], [], 0, GramCounts()

        def chunk_rows() -> Iterator[pd.DataFrame]:
            n = np.bincount(np.concatenate(learned), minlength=len(vocabulary)) if learned else np.zeros(len(vocabulary), int)
            words = pd.DataFrame({"word": [xxhash.xxh3_64_intdigest(w) - (1 << 63) for w in vocabulary], "n": n})
            words["place"] = np.arange(len(words))
            empty = dict.fromkeys(("doc_id", "held_out", "packed", "bag", "branch", "grams"))
            for at in range(0, len(words), 1 << 16):
                yield words.iloc[at:at + (1 << 16)].assign(chunk=chunk, **empty)
            yield pd.DataFrame(rows, columns=["doc_id", "held_out", "packed", "bag"]).astype({"doc_id": "Int64"}).assign(
                chunk=chunk, **dict.fromkeys(("word", "n", "place", "branch", "grams")))
            counts.merge()
            yield pd.DataFrame(_blocks(counts, branches), columns=["branch", "grams"]).assign(
                chunk=chunk, **dict.fromkeys(("word", "n", "place", "doc_id", "held_out", "packed", "bag")))

        for batch in batches:
            for doc_id, text, out in batch.itertuples(index=False):
                text = _bytes(text)
                ids = np.array([vocabulary.setdefault(w, len(vocabulary)) for w in text.lower().split()] + [0], np.int64)
                if not out:
                    learned.append(ids)
                counts.add(text, not out)
                rows.append((doc_id, out, zlib.compress(text, 1), _pack(ids)))
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield from chunk_rows()
                    chunk, vocabulary, learned, rows, size, counts = chunk + 1, {END_WORD: 0}, [], [], 0, GramCounts()
        if rows:
            yield from chunk_rows()

    chunks = materialise(docs.mapInPandas(
        read, "chunk long, word long, n long, place int, doc_id long, held_out boolean, packed binary, bag binary, "
              "branch long, grams binary"))
    values = gram_probabilities(chunks.where("grams IS NOT NULL").select("chunk", "branch", "grams"), shared)
    scored = (values.groupBy("chunk")
              .cogroup(chunks.where("packed IS NOT NULL").select("chunk", "doc_id", "held_out", "packed", "bag").groupBy("chunk"))
              .applyInPandas(_add_up, "chunk long, doc_id long, held_out boolean, bag binary, score double"))
    same = Window.partitionBy("word")
    words = chunks.where("word IS NOT NULL").select(
        "chunk", "place", "n", F.sum("n").over(same).alias("total"), (F.min("chunk").over(same) == F.col("chunk")).alias("first"))
    weighed = materialise(words.groupBy("chunk").cogroup(scored.groupBy("chunk")).applyInPandas(
        _weigh, "doc_id long, held_out boolean, score double, n_tokens long, n_known long, weight double, tokens long, kinds long"))
    tokens, kinds = weighed.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    return weighed.where("n_tokens IS NOT NULL").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("weight") - F.col("n_tokens") * F.log10(F.lit(tokens + 0.5 * (kinds + 1)))).alias("base_score"), "score")
