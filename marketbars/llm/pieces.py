"""SentencePiece encoding of texts of any length, in chunks that Spark deals out.

A giant text is cut into chunks anywhere, even inside a word.  Which pieces
cross the cuts depends on both sides, so each chunk first yields a transfer
matrix: for every piece that may cross its left cut, and every piece that may
cross its right cut, the weight of the path of pieces between them.  Paths run
over neighbours that the model would leave unmerged; all others weigh minus
infinity.  Products of the matrices in the max-plus algebra are associative and
give the one path through all cuts.  Each chunk is then encoded on its own
between the pieces settled at its cuts, with the result of the whole text.

The model's vocabulary must let no piece hold a space mark after another
character, so that words are independent; loading checks this.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from marketbars.llm.text import materialise

SPACE = "▁"
OPEN = (0, 0)  # at a text's ends no piece crosses: it begins and ends at the cut

Matrix = dict[tuple[tuple[int, int], tuple[int, int]], float]


class Pieces:
    """A SentencePiece BPE model that encodes parts of texts as they are."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        model.normalizer_spec.add_dummy_prefix = False
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.known = {p.piece for p in model.pieces if p.type == p.NORMAL}
        self.longest = max(map(len, self.known))
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.known):
            raise ValueError("the vocabulary has pieces that reach into the next word")
        self.unmerged = lru_cache(1 << 18)(self._unmerged)

    def encode(self, text: str) -> list[int]:
        return self.processor.encode(text, num_threads=1) if text else []

    def ids(self, text: str) -> np.ndarray:
        """Like ``encode``, in a form that takes a tenth of the memory."""
        return np.array(self.encode(text), np.int32)

    def _unmerged(self, left: str, right: str) -> bool:
        """Whether the model keeps the border between two neighbouring pieces."""
        if left[-1] != SPACE and right[0] == SPACE:
            return True
        return self.encode(left + right) == self.encode(left) + self.encode(right)

    @lru_cache(1 << 18)
    def single(self, piece: str) -> bool:
        """Whether the model encodes this text as one piece, or as one unknown character."""
        return len(piece) == 1 or piece in self.known and len(self.encode(piece)) == 1


def _escape(text: str) -> str:
    return text.replace(" ", SPACE)


def crossing(pieces: Pieces, text: str, cut: int) -> list[tuple[int, int]]:
    """Pieces that may cover the character before ``cut``, as characters before and after the cut."""
    return [(a, b) for a in range(1, pieces.longest + 1) for b in range(pieces.longest - a + 1)
            if a <= cut and cut + b <= len(text) and pieces.single(text[cut - a:cut + b])]


def transfer(pieces: Pieces, text: str, left: int, right: int, first: bool, last: bool) -> Matrix:
    """The transfer matrix of the chunk ``text[left:right]``; the rest of ``text`` is its surroundings.

    Paths are followed from all pieces at the left cut together.  Where a word
    begins, whatever came before no longer matters, so the work between the
    first and the last such place is skipped.
    """
    starts = [OPEN] if first else crossing(pieces, text, left)
    ends = [OPEN] if last else crossing(pieces, text, right)
    words = [m.start() + 1 for m in re.finditer(f"[^{SPACE}](?={SPACE})", text[left:right])]
    words = [left + w for w in words if pieces.longest < w < right - left - pieces.longest]
    if words:
        near = _paths(pieces, text, left, starts, words[0], [OPEN])
        far = _paths(pieces, text, words[-1], [OPEN], right, ends)
        return product(near, far)
    return _paths(pieces, text, left, starts, right, ends)


def _paths(pieces: Pieces, text: str, left: int, starts: list, right: int, ends: list) -> Matrix:
    """Weights between pieces at two cuts; ``OPEN`` stands for a cut between words."""
    reached: dict[int, dict[str, set]] = {}
    for start in starts:
        piece = text[left - start[0]:left + start[1]]
        reached.setdefault(left + start[1], {}).setdefault(piece, set()).add(start)
    found: Matrix = {}
    goal = {(right - a, right + b): (a, b) for a, b in ends if (a, b) != OPEN}
    for start in starts:  # a piece may cross both cuts
        if (place := (left - start[0], left + start[1])) in goal and start != OPEN:
            found[start, goal[place]] = 0.0
    for at in range(left, right + (OPEN in ends)):
        before = reached.pop(at, {})
        if at == right:
            found.update({(start, OPEN): 0.0 for origins in before.values() for start in origins})
            break
        for end in range(at + 1, min(len(text), at + pieces.longest) + 1) if before else ():
            piece = text[at:end]
            if not pieces.single(piece) or end > right and OPEN in ends or end >= right and OPEN not in ends and (at, end) not in goal:
                continue
            origins = {s for old, own in before.items() if not old or pieces.unmerged(old, piece) for s in own}
            if origins and (at, end) in goal:
                found.update({(s, goal[at, end]): 0.0 for s in origins})
            elif origins:
                reached.setdefault(end, {}).setdefault(piece, set()).update(origins)
    return found


def product(a: Matrix, b: Matrix) -> Matrix:
    """Max-plus product; entries left out are minus infinity."""
    rows: dict[tuple[int, int], list] = {}
    for (middle, end), weight in b.items():
        rows.setdefault(middle, []).append((end, weight))
    out: Matrix = {}
    for (start, middle), weight in a.items():
        for end, more in rows.get(middle, ()):
            out[start, end] = max(out.get((start, end), float("-inf")), weight + more)
    return out


def settle(matrices: list[Matrix]) -> list[tuple[int, int]]:
    """The pieces at all cuts of a text, its two ends included, on its one full path."""
    after = [{(OPEN, OPEN): 0.0}]  # products of all matrices from a cut to the end
    for matrix in reversed(matrices):
        after.append(product(matrix, after[-1]))
    after.reverse()
    path = [OPEN]
    for matrix, rest in zip(matrices, after[1:]):
        onward = {b: w + rest[b, OPEN] for (a, b), w in matrix.items() if a == path[-1] and (b, OPEN) in rest}
        path.append(max(onward, key=onward.get))
    return path


@lru_cache(2)
def _load(file_name: str) -> Pieces:
    return Pieces(SparkFiles.get(file_name))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small parts of the batches, so that results leave a task as they come."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            yield batch.slice(at, 200)


def _marked(text: str) -> str:
    """The text as the model sees it: a space before the first word, and spaces made visible."""
    return _escape(" " + text) if text else ""


def encode_documents(docs: DataFrame, model: str, chunk: int = 16_384) -> DataFrame:
    """The piece ids of every text, in rows of ``chunk`` characters: ``doc_id``, ``chunk``, ``n_chunks``, ``ids``.

    The ids of a text's rows, in the order of ``chunk``, are those that the
    model gives the whole text.  Empty and NULL texts have one row without ids.
    ``model`` is the model's file on the driver; Spark hands it to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = model.rpartition("/")[2]
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    giant = F.char_length("text") >= chunk

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            ids = [_load(name).ids(_marked(text)) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _load(name)
        for batch in batches:
            for doc_id, text, row_hash in batch.itertuples(index=False):
                text = _marked(text)
                rows = []
                for left in range(0, len(text), chunk):
                    right = min(len(text), left + chunk)
                    low, high = max(0, left - pieces.longest), min(len(text), right + pieces.longest)
                    part = text[low:high]
                    matrix = transfer(pieces, part, left - low, right - low, left == 0, right == len(text))
                    rows.append((doc_id, row_hash, left // chunk, -(-len(text) // chunk), part, left - low, right - low,
                                 [[*start, *end] for start, end in sorted(matrix)]))
                yield pd.DataFrame(rows, columns=["doc_id", "row_hash", "chunk", "n_chunks", "part", "left", "right", "matrix"])

    def cuts(matrices: pd.Series) -> pd.Series:
        return matrices.map(lambda own: [list(x) for x in settle(
            [{((a, b), (c, d)): 0.0 for a, b, c, d in m} for m in own])])

    def between(parts: pd.Series, left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_load(name).ids(part[a:b]) for part, a, b in zip(parts, left, right)], dtype=object)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    small = docs.where(~giant).mapInArrow(whole, f"doc_id {doc_id}, ids array<int>").select(
        "doc_id", F.lit(0).alias("chunk"), F.lit(1).alias("n_chunks"), "ids")
    parts = materialise(docs.where(giant).select("doc_id", "text", F.sha2(F.concat_ws(":", "doc_id", "text"), 256).alias("row_hash"))
                        .mapInPandas(cut, "doc_id long, row_hash string, chunk int, n_chunks int, part string,"
                                          "left int, right int, matrix array<array<int>>"))
    # Repeated rows give equal matrices, which the set holds once.
    settled = parts.groupBy("row_hash").agg(F.sort_array(F.collect_set(F.struct("chunk", "matrix"))).alias("own"))
    settled = settled.select("row_hash", F.pandas_udf(cuts, "array<array<int>>")(
        F.transform("own", lambda x: x["matrix"])).alias("cuts"))
    over = lambda k: F.get(F.get("cuts", F.col("chunk") + k), F.lit(1))
    large = parts.join(settled, "row_hash").select(
        "doc_id", "chunk", "n_chunks", F.pandas_udf(between, "array<int>")(
            "part", F.col("left") + over(0), F.col("right") + over(1)).alias("ids"))
    return small.union(large)


def decode_chunks(encoded: DataFrame, model: str) -> DataFrame:
    """Adds ``text`` to the rows of ``encode_documents``: joined in order, they are the document."""
    encoded.sparkSession.sparkContext.addFile(model)
    name = model.rpartition("/")[2]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            texts = [_load(name).processor.decode(own) for own in part.column("ids").to_pylist()]
            texts = [t[1:] if k == 0 else t for t, k in zip(texts, part.column("chunk").to_pylist())]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("text", StringType())]))
