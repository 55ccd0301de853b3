"""Token alignment against a search of overlaps token by token, on texts made up for the test."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from marketbars.llm import token_alignment

TEXTS = [None, "", " ", "same text here", "same text here", "<|endoftext|> and <s> </s> <unk> <0x41>", "▁ changed", "漢字🙂é́ \x00 a",
         "  two  spaces \n\n x\t", "a" * 3000, "don't  \n x 12 3a b   c\x1c d \x85 e", "trail   ", "naïve’s\n\n  Ünï ’t",
         "unbelievable transformations of internationalisation " * 30]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ranges(ids, tokens):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(tokens[i]), i))
        at += len(tokens[i])
    return out


def test_alignment_equals_search_token_by_token(spark, files):
    a, b = token_alignment.byte_level(files[0]), token_alignment.pieces(files[1])
    whole_a, whole_b = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    whole_a.encode_special_tokens = True
    rows, times = [], Counter()
    for text in TEXTS:
        # The tokenizers see whole texts here, and a model of its own adds the space for B.
        ids = whole_a.encode(" " + text, add_special_tokens=False).ids if text else [], whole_b.encode(text) if text else []
        if any(b"".join(side.tokens[i] for i in own) != (" " + text).encode() for side, own in zip((a, b), ids) if text):
            ids = [], []
        left, right = ranges(ids[0], a.tokens), ranges(ids[1], b.tokens)
        links = [(x, y) for s, e, x in left for t, u, y in right if s < u and t < e]
        times.update(links)
        groups, begin = [], 0
        for end in sorted({e for _, e, _ in left} & {e for _, e, _ in right}):
            inside = [",".join(str(i) for s, _, i in side if begin <= s < end) for side in (left, right)]
            groups.append("|".join(inside))
            begin = end
        rows.append((left, right, groups, links))
    best = {y: max(n for (_, z), n in times.items() if z == y) for _, y in times}
    want = [(i, len(left), len(right), len(groups), len(links), sum(times[p] == best[p[1]] for p in links),
             sum(times[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, (left, right, groups, links) in enumerate(rows)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, packed string")
    found = token_alignment.align_documents(docs.repartition(3), *files)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == want
    assert token_alignment.align_documents(docs.limit(0), *files).collect() == []


def test_rows_without_id_and_empty_texts_alone(spark, files):
    docs = spark.createDataFrame([(None, None), (None, "")], "doc_id long, text string")
    assert [tuple(r) for r in token_alignment.align_documents(docs, *files).collect()] == [(None, 0, 0, 0, 0, 0, 0, "")] * 2
