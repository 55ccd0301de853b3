"""Aligns the tokens that two tokenizers give the same text.

Every token covers a range of the text's bytes.  All ranges of both tokenizers are
sorted by start, and the running maximum of their ends tells where groups break: a
group ends where the next range starts at or after everything before it has ended.
Both tokenizers cover every byte once, so that is where tokens of both end together.
Within a group, each token of one side is linked with those of the other that it
overlaps.

How often two ids are linked in the whole corpus tells which pairs correspond.

Neither tokenizer has tokens that reach over a single space into the next word, so each
distinct word of a chunk of texts is aligned once.  Only the distinct pairs of ids that a
chunk links travel to be counted, and their counts return to the chunk's texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import tokenizers
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.pieces import SPACE, Pieces
from marketbars.llm.text import stored

CHUNK_CHARACTERS = 4 << 20
WORDS_AT_ONCE = 1 << 14
AFTER = (",", "|", ";", "\n")  # what follows a token: one of its own side, the other side, a group, a word
WORD = re.compile(r"(?<=\S)(?= \S)")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as the characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Side:
    """A tokenizer's ``encode``, and the bytes that each of its ids stands for."""

    def __init__(self, encode, tokens: list[bytes]) -> None:
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.names = np.array([[f"{i}{mark}" for mark in AFTER] for i in range(len(tokens))], object)


def byte_level(path: str) -> Side:
    """A byte-level BPE tokenizer that reads its special tokens' strings as plain text."""
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    decode = _byte_of_character()
    tokens = [bytes(decode[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
    return Side(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], tokens)


def pieces(path: str) -> Side:
    """A SentencePiece model that adds no space to the texts."""
    model = Pieces(path).processor
    tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode()
              for i, piece in enumerate(model.id_to_piece(list(range(model.get_piece_size()))))]
    return Side(lambda texts: model.encode(texts, num_threads=1), tokens)


@lru_cache(1)
def _load(first: str, second: str) -> tuple[Side, Side]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for every core
    return byte_level(SparkFiles.get(first)), pieces(SparkFiles.get(second))


def coalesce(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of every range; ranges are given in the order of their starts."""
    reached = np.maximum.accumulate(end)
    return np.cumsum(np.r_[False, start[1:] >= reached[:-1]])


def overlaps(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping pairs of two sides that cover the same bytes without gaps, given the ends of their ranges."""
    first = np.searchsorted(b_end, np.r_[0, a_end[:-1]], "right")
    n = np.searchsorted(b_end, a_end, "left") - first + 1
    return np.repeat(np.arange(len(a_end)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)


def _encode(words: list[str], side: Side) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words behind each other, and how many each word has: none if the tokenizer changes it."""
    ids = side.encode(words)
    count = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = list(chain.from_iterable(ids))
    if b"".join(map(side.tokens.__getitem__, flat)) != "".join(words).encode():
        kept = np.array([b"".join(map(side.tokens.__getitem__, own)) == word.encode() for word, own in zip(words, ids)])
        return np.array(flat, np.int64)[np.repeat(kept, count)], count * kept
    return np.array(flat, np.int64), count


def _changes(x: np.ndarray) -> np.ndarray:
    """Whether each element is the last of a run of equal ones."""
    return np.r_[x[1:] != x[:-1], True][:len(x)]


def align(words: list[str], sides: tuple[Side, Side]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Aligns each word on its own.

    Gives the numbers of A tokens, B tokens, groups and links of each word, its groups
    as text, and for each link its word and the ids of A and B.  A word that either side
    changes has zeros.
    """
    (a_ids, n_a), (b_ids, n_b) = (_encode(words, side) for side in sides)
    kept = (n_a > 0) & (n_b > 0)
    a_ids, b_ids = a_ids[np.repeat(kept, n_a)], b_ids[np.repeat(kept, n_b)]
    n_a, n_b = n_a * kept, n_b * kept

    # The words lie behind each other in one row of bytes, so all of them are aligned at once.
    size = [side.sizes[own] for side, own in zip(sides, (a_ids, b_ids))]
    end = [np.cumsum(own) for own in size]
    stop, start = np.concatenate(end), np.concatenate(end) - np.concatenate(size)
    kind = np.repeat([0, 1], [len(a_ids), len(b_ids)])
    name = np.concatenate([a_ids, b_ids + len(sides[0].tokens)])
    word = np.concatenate([np.repeat(np.arange(len(words)), n) for n in (n_a, n_b)])
    order = np.lexsort((kind, start))
    group = coalesce(start[order], stop[order])[:len(order)]
    by_side = np.argsort(2 * group + kind[order], kind="stable")
    order, group = order[by_side], group[by_side]
    kind, name, word = kind[order], name[order], word[order]
    after = np.select([_changes(word), _changes(group), _changes(kind)], [3, 2, 1], 0)
    groups = "".join(np.concatenate([side.names for side in sides])[name, after]).split("\n")[:-1]
    texts = np.full(len(words), "", object)
    texts[kept] = groups

    a, b = overlaps(*end) if len(a_ids) else (a_ids, b_ids)
    of = np.repeat(np.arange(len(words)), n_a)[a]
    tally = lambda x: np.bincount(x, minlength=len(words))
    return np.stack([n_a, n_b, tally(word[_changes(group)]), tally(of)], axis=1), texts.tolist(), of, a_ids[a], b_ids[b]


SIZES = ["n_a", "n_b", "n_groups", "n_links"]
TEXT_ROWS = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, packed binary"
PAIR_ROWS = "place long, a int, b int, n long"


def _pack(x: np.ndarray) -> bytes:
    return x.astype("<u4").tobytes()


def _chunk(chunk: int, doc_ids: list, texts: list[np.ndarray], words: list[str], sides: tuple[Side, Side]) -> Iterator[pd.DataFrame]:
    """The rows of a chunk whose texts are given as places in ``words``.

    There is one for each text with the words it holds, one with the links of all
    words, as places among the chunk's pairs of ids, and one for each of these pairs.
    """
    parts = [align(words[at:at + WORDS_AT_ONCE], sides) for at in range(0, max(1, len(words)), WORDS_AT_ONCE)]
    sizes, groups, of, a, b = (list(x) for x in zip(*parts))
    sizes, groups, a, b = np.concatenate(sizes), list(chain.from_iterable(groups)), np.concatenate(a), np.concatenate(b)
    of = np.concatenate([own + k * WORDS_AT_ONCE for k, own in enumerate(of)])
    texts = [own if sizes[own, 0].all() else own[:0] for own in texts]
    rows = pd.DataFrame(np.array([sizes[own].sum(axis=0) for own in texts]), columns=SIZES)
    rows["groups_sha256"] = [hashlib.sha256(";".join([groups[w] for w in own.tolist()]).encode()).hexdigest() if len(own) else ""
                             for own in texts]
    rows["packed"] = [_pack(np.stack(np.unique(own, return_counts=True))) for own in texts]
    yield rows.assign(chunk=chunk, doc_id=pd.array(doc_ids, "Int64"), **dict.fromkeys(("place", "a", "b", "n")))
    pairs, place = np.unique(a * len(sides[1].tokens) + b, return_inverse=True)
    used = np.bincount(np.concatenate(texts), minlength=len(words))
    n = np.bincount(place, used[of], len(pairs)).astype(np.int64)
    nothing = dict.fromkeys(("doc_id", *SIZES, "groups_sha256"))
    yield pd.DataFrame({"chunk": [chunk], "packed": [_pack(np.r_[len(words), sizes[:, 3], place])]}).assign(
        **nothing, **dict.fromkeys(("place", "a", "b", "n")))
    links = pd.DataFrame({"place": np.arange(len(pairs)), "a": pairs // len(sides[1].tokens), "b": pairs % len(sides[1].tokens), "n": n})
    for at in range(0, len(links), 1 << 16):
        yield links.iloc[at:at + (1 << 16)].assign(chunk=chunk, packed=None, **nothing)


def _add_up(pairs: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
    """The totals of a chunk's texts from the counts of its pairs."""
    words = texts["n_a"].isna()
    links = np.frombuffer(texts["packed"][words].iloc[0], "<u4").astype(np.int64)
    n_links, place = links[1:links[0] + 1], links[links[0] + 1:]
    found = np.zeros((2, len(pairs)), np.int64)
    found[:, pairs["place"]] = pairs[["best", "count"]].to_numpy(np.int64).T
    ends = np.cumsum(n_links)
    sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(found[:, place], axis=1)], axis=1)
    totals = sums[:, ends] - sums[:, ends - n_links]
    texts = texts[~words]
    own = [np.frombuffer(packed, "<u4").reshape(2, -1).astype(np.int64) for packed in texts["packed"]]
    n_best, count_sum = np.array([totals[:, place] @ times for place, times in own], np.int64).reshape(-1, 2).T
    return texts[["doc_id", *SIZES, "groups_sha256"]].astype(dict.fromkeys(["doc_id", *SIZES], "Int64")).assign(
        n_best=n_best, count_sum=count_sum)


def align_documents(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row per row of ``docs``: how a byte-level BPE (A) and a SentencePiece model (B) cut its text.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups and ``n_links`` the
    overlapping pairs of tokens.  ``count_sum`` adds up how often the ids of each link
    are linked in all texts, and ``n_best`` counts the links whose A id is linked with
    their B id as often as any other is.  ``groups_sha256`` is the checksum of the groups
    as text: ids divided by commas, the two sides by ``|`` and groups by ``;``.

    Both tokenizers see a space before the text.  Texts that are NULL or empty, or that
    either of them changes, have zeros and an empty checksum.  Repeated rows count as
    often as they occur; other columns are ignored.  A very long text is one chunk.
    ``first`` and ``second`` are the tokenizers' files on the driver.
    """
    for path in (first, second):
        docs.sparkSession.sparkContext.addFile(path)
    names = os.path.basename(first), os.path.basename(second)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides, chunk = _load(*names), TaskContext.get().partitionId() << 24
        doc_ids, texts, words, size = [], [], {}, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                own = WORD.split(" " + text) if text else []
                doc_ids.append(doc_id)
                texts.append(np.array([words.setdefault(w, len(words)) for w in own], np.int64))
                size += len(text or "")
                if size >= CHUNK_CHARACTERS:
                    yield from _chunk(chunk, doc_ids, texts, list(words), sides)
                    doc_ids, texts, words, size, chunk = [], [], {}, 0, chunk + 1
        if doc_ids:
            yield from _chunk(chunk, doc_ids, texts, list(words), sides)

    rows = stored(docs.select("doc_id", "text").mapInPandas(run, f"{TEXT_ROWS}, {PAIR_ROWS}"))
    pairs = rows.where("place IS NOT NULL").select("chunk", "place", "a", "b", "n")
    counted = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    counted = counted.withColumn("best", (F.max("count").over(Window.partitionBy("b")) == F.col("count")).cast("int"))
    found = pairs.join(counted, ["a", "b"]).select("chunk", "place", "count", "best")
    texts = rows.where("place IS NULL").select(F.col("chunk").alias("text_chunk"), "doc_id", *SIZES, "groups_sha256", "packed")
    return found.groupBy("chunk").cogroup(texts.groupBy("text_chunk")).applyInPandas(
        _add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
