"""SimHash components against a comparison of all pairs, on texts made up for the test."""

import random
import re

import pytest
import xxhash

from marketbars.llm import fingerprints


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [words[i:i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest id reachable from each (id, fingerprint), by comparing all pairs."""
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = lambda g: [i for (i, _), own in zip(prints, group) if own == g and i is not None]
    return [min(ids(g), default=None) for g in group]


@pytest.mark.parametrize("crowd", [fingerprints.CROWD, 3])
def test_components_equal_those_of_all_pairs(spark, crowd):
    rng = random.Random(7)
    long = [f"w{rng.randrange(500)}" for _ in range(1500)]
    texts = [None, "", " \t\n", "One two", "one TWO", "É é  x", "a\x0bb c d e", "漢字 🙂"]
    texts += [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 12))) for _ in range(60)]
    for _ in range(60):  # near copies of a long text
        own = long[:]
        own[rng.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[-1], 1), (None, "alone here", 1), (5, "twice", 1), (5, "twice", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int").repartition(3)
    found = fingerprints.fingerprint_components(docs, crowd).collect()
    prints = [(i, fingerprint(t)) for i, t, _ in rows]
    want = [(i, f"{p:016x}", c) for (i, p), c in zip(prints, components(prints))]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert fingerprints.fingerprint_components(docs.limit(0), crowd).collect() == []


def test_cells_join_all_close_fingerprints():
    import numpy as np
    rng = np.random.default_rng(1)
    for differing in range(5):
        for a in rng.integers(-2**63, 2**63 - 1, 200):
            b = a
            for bit in rng.permutation(64)[:differing]:
                b = b ^ np.array(1 << int(bit), np.uint64).view(np.int64)
            cell, place = fingerprints.cells(np.array([a, b]))
            assert set(cell[place == 0]) & set(cell[place == 1])


def test_runs_of_a_cell_go_on_over_batches():
    import pandas as pd
    import numpy as np
    prints = np.arange(40) * 8 % 64  # bits 3 to 5 only: all are close
    cell = np.repeat([1, 2, 3, 4], [2, 30, 1, 7])
    batches = [pd.DataFrame({"cell": cell[i:i + 4], "fingerprint": prints[i:i + 4]}) for i in range(0, 40, 4)]
    whole = pd.concat(fingerprints._within_cells(100)(iter(batches)))
    assert len(whole) > 36 - 4 and (whole["a"] != whole["b"]).any()
    crowded = pd.concat(fingerprints._within_cells(10)(iter(batches)))
    assert (crowded["a"].to_numpy()[:30] == crowded["b"].to_numpy()[:30]).sum() >= 26
