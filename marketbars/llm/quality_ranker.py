"""Quality scores learned from preferences between documents.

In a Bradley-Terry model a good document beats a bad one with a probability
that depends on the difference of their scores.  Scores are linear in measures
of the text; the weights minimise the logistic loss over pairs of a good and a
bad labelled document.  A quantile of the scores then separates the classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.quality_rules import measure

# Shares of a text that rise with a fault, each capped where more says no more.
FEATURES = {
    "symbols": "least(n_symbols / greatest(n_words, 1), 1)",
    "capitals": "least(n_capitals / greatest(word_chars, 1), 0.5)",
    "stutters": "least(n_stutters / greatest(n_words, 1), 0.5)",
    "dup_lines": "least(n_dup_lines / greatest(n_lines, 1), 1)",
    "repeats": "least(n_repeat_words / greatest(n_words, 1), 1)",
    "word_length": "least(abs(word_chars / greatest(n_words, 1) - 6), 10)",
    "short": "if(n_words < 20, 1, 0)",
    "length": "ln(1 + n_words)",
}


@dataclass(frozen=True)
class Ranking:
    weights: dict[str, float]
    threshold: float

    def score(self) -> Column:
        """Between 0 and 1; 0.5 is the threshold that separates good from bad."""
        raw = sum((F.expr(FEATURES[k]) * w for k, w in self.weights.items()), F.lit(-self.threshold))
        return 1 / (1 + F.exp(-raw))


def fit_pairs(features: np.ndarray, good: np.ndarray, rounds: int = 16, ridge: float = 1e-3,
              seed: int = 7) -> Ranking:
    """Weights from ``rounds`` random pairings of good with bad rows, by Newton's method.

    The threshold leaves as large a share of the rows below it as are labelled
    bad.  Without both labels there is no preference: every score is then 0.5.
    """
    names = list(FEATURES)
    if good.all() or not good.any():
        return Ranking(dict.fromkeys(names, 0.0), 0.0)
    scale = features.std(axis=0) + 1e-9
    x, rng = features / scale, np.random.default_rng(seed)
    best, worst = x[good], x[~good]
    n = max(len(best), len(worst))
    pick = lambda rows: rows[rng.permutation(np.resize(np.arange(len(rows)), n))]
    diff = np.concatenate([pick(best) - pick(worst) for _ in range(rounds)])
    w = np.zeros(len(names))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(diff @ w, -30, 30)))
        gradient = diff.T @ (1 - p) / len(diff) - ridge * w
        curvature = (diff * (p * (1 - p))[:, None]).T @ diff / len(diff) + ridge * np.eye(len(w))
        w = w + np.linalg.solve(curvature, gradient)
    raw = np.sort(x @ w)
    cut = int((~good).sum())
    return Ranking(dict(zip(names, (w / scale).tolist())), float(raw[cut - 1] + raw[cut]) / 2)


def learn(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Ranking:
    """Fits the ranking to labelled documents, to ``most_rows`` of them chosen by hash if there are more."""
    chosen = (labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    measured = measure(docs.join(F.broadcast(chosen), "doc_id"), ["doc_id", "quality"])
    rows = (measured.select("document.quality", *[F.expr(e).cast("double") for e in FEATURES.values()])
            .toPandas().to_numpy(dtype=float))
    rows = rows[np.lexsort(rows.T)]
    return fit_pairs(rows[:, 1:], rows[:, 0] == 1)


def score(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``doc_id`` and ``score`` of every document; a NULL text is scored like an empty one."""
    return measure(docs, ["doc_id"]).select("document.doc_id", ranking.score().alias("score"))
