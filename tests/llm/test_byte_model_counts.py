"""The byte model's counts cover all of a varied corpus."""

import random
import string

import numpy as np
import pytest


def test_scores_use_every_gram(spark):
    from pyspark.sql import functions as F

    from marketbars.llm import byte_model
    rng = random.Random(3)
    # Made-up text with over a million distinct grams; the last one repeats parts of others.
    texts = ["".join(rng.choices(string.ascii_lowercase, k=100_000)) for _ in range(13)]
    texts.append("".join(t[500:700] for t in texts))
    keys, n = np.unique(np.concatenate([byte_model.grams(t.encode()) for t in texts[:-1]]), return_counts=True)
    whole = byte_model.ByteModel(keys, n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in byte_model.score(docs, F.col("doc_id") == 13).collect()}
    assert len(keys) > 1_000_000
    assert scores == {i: pytest.approx(whole.log_probabilities(byte_model.grams(t.encode())).sum()) for i, t in enumerate(texts)}
