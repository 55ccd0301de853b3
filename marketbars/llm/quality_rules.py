"""Quality rules as weak supervision.

Each rule looks at one measure of a text and votes good, votes bad or abstains.
No rule decides alone: expectation-maximisation estimates from all votes how
often each rule errs on good and on bad texts, and a text is kept by its
posterior probability of being good.  Votes take few distinct patterns
(3 ** number of rules at most), so the estimation runs on their counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.text import ASCII_SPACE, materialise, with_shingles, words

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good``, bad from ``bad``, and abstains between or without words."""

    name: str
    share: str
    good: float
    bad: float

    def vote(self) -> Column:
        share = F.expr(self.share)
        return F.when(share <= self.good, 1).when(share >= self.bad, 0)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.02, 0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.1, 0.3),
    Rule("stutter", "try_divide(n_stutters, n_words)", 0.05, 0.2),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.4),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.05, 0.2),
)


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts over each whole text, beside the columns ``keep`` in the struct ``document``.

    A NULL text counts as empty.  ``n_repeat_words`` are the words inside
    windows of eight words that the text holds twice or more;  ``n_stutters``
    are words equal to the word before.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    step = docs.select(F.struct(*keep).alias("document"), text.alias("text"))
    step = step.select(
        "document", words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(ASCII_SPACE)) != "").alias("lines"),
        (F.char_length(F.replace("text", F.lit(" "), F.lit("")))
         - F.regexp_count("text", F.lit(r"[\x09-\x0D]"))).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"))
    step = step.select(
        "document", "word_chars", "n_symbols", "n_capitals",
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"))
    hashes = F.col("hashes")
    step = step.withColumns({
        "n_words": F.size(hashes),
        "n_stutters": F.size(F.filter(hashes, lambda h, i: (i > 0) & (h == F.get(hashes, i - 1))))})
    step = with_shingles(step, WINDOW, name="windows")
    # Only texts that repeat a window pay for sorting their windows.
    step = step.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    ranked = F.col("sorted")
    same = lambda x, k: F.coalesce(F.get(ranked, k)["w"] == x["w"], F.lit(False))
    step = step.withColumn("starts", F.sort_array(F.transform(
        F.filter(ranked, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])))
    starts = F.col("starts")
    covered = F.transform(starts, lambda s, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
    step = step.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0), lambda total, x: total + x), F.lit(0)))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_capitals", "n_stutters"]
    return step.select("document", *[F.col(c).cast("long").alias(c) for c in counts])


def base_failed() -> Column:
    """Too short, or mostly repeated windows: rejected whatever the votes say."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


@dataclass(frozen=True)
class VoteModel:
    """The share of good texts, and how often each rule votes good on good and on bad ones."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def probability(self) -> Column:
        """Posterior probability that a measured text is good; abstentions say nothing."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, good, bad in zip(RULES, self.on_good, self.on_bad):
            vote = rule.vote()
            odds += (F.when(vote == 1, math.log(good / bad))
                     .when(vote == 0, math.log((1 - good) / (1 - bad))).otherwise(0.0))
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 200,
              weight: float = 0.01, least_on_good: float = 0.995) -> VoteModel:
    """Expectation-maximisation over vote patterns and their counts.

    The estimates start from, and are held near by ``weight`` times the number
    of texts, the belief that rules seldom blame good texts and often miss bad
    ones.  Without texts that belief is the model.  A rule's limits are set so
    that it blames hardly any good text; ``least_on_good`` holds the estimates
    to that, else a frequent fault of one kind could pass for normal text.
    """
    total = sum(n for _, n in patterns)
    start_good, start_bad, start_share = 0.998, 0.6, 0.9
    held = max(weight * total, 1e-6)
    share, on_good, on_bad = start_share, [start_good] * len(RULES), [start_bad] * len(RULES)
    for _ in range(rounds):
        sums = [[start_good * held, held, start_bad * held, held] for _ in RULES]
        good_total = start_share * held
        for votes, n in patterns:
            good, bad = share, 1 - share
            for v, g, b in zip(votes, on_good, on_bad):
                if v is not None:
                    good *= g if v else 1 - g
                    bad *= b if v else 1 - b
            p = good / (good + bad)
            good_total += p * n
            for s, v in zip(sums, votes):
                if v is not None:
                    s[0] += p * n * v
                    s[1] += p * n
                    s[2] += (1 - p) * n * v
                    s[3] += (1 - p) * n
        share = good_total / (total + held)
        on_good = [max(least_on_good, s[0] / s[1]) for s in sums]
        on_bad = [s[2] / s[3] for s in sums]
    return VoteModel(share, tuple(on_good), tuple(on_bad))


def learn(measured: DataFrame) -> VoteModel:
    """Fits the vote model to all measured texts that pass the base limits."""
    names = [r.name for r in RULES]
    counts = (measured.where(~base_failed())
              .select(*[r.vote().alias(r.name) for r in RULES])
              .groupBy(*names).count().orderBy(*names).collect())
    return fit_votes([(tuple(row[:-1]), row[-1]) for row in counts])


def judge(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``quality`` and ``kept``.

    Texts that are NULL, blank or too short fail; repeated rows are judged alike.
    """
    measured = materialise(measure(docs, ["doc_id"]))
    return _verdict(measured, learn(measured), threshold).select("document.doc_id", "*").drop("document")


def _verdict(measured: DataFrame, model: VoteModel, threshold: float) -> DataFrame:
    return (measured.withColumns({"base_failed": base_failed(), "quality": model.probability()})
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns.

    Measured texts are stored before they are filtered: Spark would else move
    the filter, and with it the measures, to places where they run many times.
    """
    measured = materialise(measure(docs, docs.columns))
    return _verdict(measured, learn(measured), threshold).where("kept").select("document.*")
