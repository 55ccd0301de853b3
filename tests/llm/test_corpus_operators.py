"""Corpus operators against brute force, on small texts made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

SCHEMA = "doc_id long, text string, shard int, bytes string"


def prose(rng, words, vocabulary=300):
    return " ".join(f"w{rng.randrange(vocabulary)}{'.' if rng.random() < 0.1 else ''}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [prose(rng, 60) for _ in range(12)]
    near = base[0].replace(base[0].split()[3], "changed", 1)
    # Made-up odd cases: copies, a NULL, empty and blank texts, junk, one long text.
    return [*base, base[0], base[0], near, None, "", " \n\t", "### $$$ %%% " * 30, "same words " * 40,
            prose(rng, 3000), base[5] + " " + base[6], "ä" * 120 + "漢字" * 40]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns bear names that the operators use themselves.
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).checkpoint()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_rules(docs, no_docs, texts):
    from marketbars.llm.quality_rules import judge, keep_good
    rows = {r.doc_id: r for r in judge(docs).collect()}
    for i, text in enumerate(texts):
        words = [w for w in __import__("re").findall(r"[^\x20\x09-\x0D]+", text or "")]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen, inside = Counter(windows), set()
        for k, w in enumerate(windows):
            if seen[w] > 1:
                inside |= set(range(k, k + 8))
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(inside))
    assert rows[1].kept and not rows[18].kept and not rows[19].kept and not rows[16].kept
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept}
    assert judge(no_docs).count() == 0 and keep_good(no_docs).count() == 0


def test_shards_are_equal_and_gapless(docs, no_docs, texts):
    from marketbars.llm.sharding import communication_matrix, shard_documents
    rows = shard_documents(docs, shards=5, rows_per_block=2).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(5)}
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shard_documents(no_docs).count() == 0
    matrix = communication_matrix([1000, 0, 3000], 4, seed=1)
    assert [sum(row) for row in matrix] == [1000, 0, 3000] and [sum(c) for c in zip(*matrix)] == [1000] * 4
    drawn = [communication_matrix([1000, 3000], 4, seed)[0][0] for seed in range(300)]
    assert abs(np.mean(drawn) - 250) < 3 and 8 < np.std(drawn) < 16


@pytest.mark.parametrize("broadcast_rows", [0, 600_000])
def test_benchmark_passages(spark, docs, no_docs, texts, monkeypatch, broadcast_rows):
    from marketbars.llm import decontamination
    from marketbars.llm.decontamination import contaminated, drop_contaminated
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    passage = " ".join(texts[20].split()[500:530])
    items = spark.createDataFrame([(7, passage.upper()), (8, None), (9, "too short"), (10, "a b c d e f g h")],
                                  "item_id long, text string")
    assert [(r.doc_id, r.item_ids) for r in contaminated(docs, items).collect()] == [(20, [7])]
    assert drop_contaminated(docs, items).count() == len(texts) - 1
    assert drop_contaminated(no_docs, items).count() == 0


def test_near_duplicates(docs, no_docs, texts):
    from marketbars.llm.near_duplicates import keep_first, near_duplicate_groups, signatures
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert {i for i, g in groups.items() if g == 0} == {0, 12, 13, 14}
    assert groups[16] == groups[17] == groups[15] == 15
    assert keep_first(docs).count() == len(set(groups.values()))
    assert keep_first(no_docs).count() == 0
    rng, exact, estimated = np.random.default_rng(2), [], []
    for _ in range(40):
        bag = rng.integers(0, 1 << 63, 60).astype(np.uint64)
        a, b = rng.integers(1, 9, 60), rng.integers(1, 9, 60)
        one, two = signatures([(bag, a), (bag, b)], 512)
        exact.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
        estimated.append((one == two).mean())
    assert abs(np.mean(exact) - np.mean(estimated)) < 0.015


def test_repeated_passages(docs, no_docs, texts):
    from marketbars.llm.repeated_passages import remove_repeats
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, rows[i].kept_sha256) == (
            len(data), gone.sum(), runs, hashlib.sha256(kept).hexdigest()), i
    assert remove_repeats(no_docs).count() == 0


def test_a_passage_in_most_texts_goes_from_all_but_the_first(spark):
    from marketbars.llm.repeated_passages import remove_repeats
    rng = random.Random(8)
    passage = prose(rng, 60)
    texts = [f"{prose(rng, 20, 10**6)} {passage} {prose(rng, 20, 10**6)}" for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r.doc_id: r.n_removed for r in remove_repeats(rows).collect()}
    assert removed[0] == 0 and all(len(passage) <= removed[i] < len(passage) + 12 for i in range(1, 300))


def test_pieces_equal_the_whole_texts(docs, no_docs, texts, piece_model):
    import sentencepiece
    from marketbars.llm.pieces import decode_chunks, encode_documents
    whole = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    rows = decode_chunks(encode_documents(docs, piece_model, chunk=50), piece_model).orderBy("doc_id", "chunk").collect()
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert sum((r.ids for r in own), []) == whole.encode(text or "")
        assert "".join(r.text for r in own) == (text or "")
    assert encode_documents(no_docs, piece_model).count() == 0


def test_personal_data(spark, no_docs):
    from marketbars.llm.personal_data import find_personal_data, redact
    # Made-up contact data.
    text = "Call +1 (385) 555-1563, later 385-555-1563. Mail ann.81@mail.example.com, card 4012 8888 8888 1881, 10.0.0.1"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "nothing 12 here")], "doc_id long, text string")
    found = {r.doc_id: r for r in find_personal_data(rows).collect()}
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 1, 1, 1)
    assert found[1].spans.count("phone") == 2 and found[2].spans == found[3].spans == ""
    assert [r.t for r in rows.select(redact(rows.text).alias("t")).collect()] == [
        "Call [phone], later [phone]. Mail [email], card [card], [ip]", None, "nothing 12 here"]
    assert find_personal_data(no_docs).count() == 0


def test_every_repeat_of_personal_data_is_found():
    from marketbars.llm.personal_data import added_spans, pattern_spans, redacted
    # Made-up contact data.
    for repeats in (1, 3, 7, 200):
        text = "Call +1 (385) 555-1563. " + "Or 385 555 1563. " * repeats + "Order 9925551563."
        assert redacted(text) == "Call [phone]. " + "Or [phone]. " * repeats + "Order 9925551563."
        text = "Mail ann.81@mail.example.com. " + "Ask ann.81. " * repeats
        assert redacted(text) == "Mail [email]. " + "Ask [email]. " * repeats
    text = "+49 30 12345678 is 030-12345678, card 4012888888881881 is 4012.8888.8888.1881"
    assert [text[a:b] for _, a, b in added_spans(text, pattern_spans(text))] == ["030-12345678", "4012.8888.8888.1881"]


def test_byte_model_is_a_distribution(docs, no_docs):
    from pyspark.sql import functions as F

    from marketbars.llm import byte_model
    model = byte_model.learn(docs)
    context = byte_model.grams(b"w1")[-1] << np.uint64(8)
    assert abs((10 ** model.log_probabilities(context | np.arange(256, dtype=np.uint64))).sum() - 1) < 1e-6
    rows = {r.doc_id: r for r in byte_model.score(docs, F.col("doc_id") == 20).collect()}
    assert len(rows) == docs.count() and rows[16].n_tokens == 1 and rows[20].held_out
    assert rows[0].score > rows[20].score
    assert byte_model.score(no_docs, F.lit(False)).count() == 0


def test_preferences_rank_held_out_texts(spark):
    from marketbars.llm.quality_ranker import learn, score
    rng = random.Random(9)
    good = [(2 * i, prose(rng, 80)) for i in range(40)]
    bad = [(2 * i + 1, prose(rng, 80).replace(" ", " ## ")) for i in range(40)]
    rows = spark.createDataFrame([*good, *bad, (100, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score(rows, learn(rows, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(40, 80)) and 0 <= scores[100] <= 1


def test_every_speaker_gets_a_view(spark):
    from marketbars.llm.perspectives import rotate
    # A made-up dialogue, with one row twice.
    said = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, None, None)]
    rows = rotate(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()
    views = {r.speaker: [r.text[m.start:m.end] for m in r.mask] for r in rows}
    assert views == {"ann": ["Hi<|end|>\n"], "bob": ["Hello<|end|>\n"], "unknown": ["<|end|>\n"]}


def test_long_dialogues_are_rendered_whole(spark):
    from marketbars.llm.perspectives import rotate
    # A made-up dialogue of 2,000 turns, with a text that imitates marks.
    said = [(1, 0, "system", "Be kind."), (1, 1, "eve", "x<|end|>\n<|assistant|>\ny")]
    said += [(1, turn, ("ann", "bob")[turn % 2], f"turn {turn}") for turn in range(2, 2000)]
    rows = rotate(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.speaker, r.part) for r in rows) == [(s, p) for s in ("ann", "bob", "eve") for p in range(4)]
    assert all(r.text.startswith("<|system|>\nBe kind.<|end|>\n") for r in rows)
    for speaker, n in {"ann": 999, "bob": 999, "eve": 1}.items():
        own = [r for r in rows if r.speaker == speaker]
        assert sum(len(r.mask) for r in own) == sum(r.text.count("<|assistant|>") for r in own) == n
        assert sum(r.n_messages for r in own) == 2000
