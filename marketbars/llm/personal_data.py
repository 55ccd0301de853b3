"""Personal data in texts: exact patterns, and a skip-chain random field for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Texts often repeat such data in another notation: a phone number without its
country code, a card number with other separators, the name part of an address.
Each mention is a node of a random field over the labels below.  What the
patterns found is observed.  Neighbouring mentions share weak potentials, and
every mention shares a strong one with the observed mention of the same thing,
however far apart and however often repeated.  Loopy belief propagation makes
the labels of a document agree; mentions that it labels are added to the spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Potentials, as log weights: of a pattern's own label, which nothing outweighs, of no label for any
# other mention, and for equal labels of neighbours and of mentions of the same thing.
PATTERN, NONE, NEIGHBOUR, SAME_THING = 1e9, 1.5, 0.1, 4.0

LOCAL = r"[A-Za-z0-9._%+-]"
DOMAIN = r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
EMAIL = re.compile(rf"(?<!{LOCAL}){LOCAL}++{DOMAIN}")
EMAIL_HERE = re.compile(rf"{LOCAL}++{DOMAIN}")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9])++")
KEY_DIGITS = 7


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses.  One starts where a run of its characters does, or right after another."""
    at = 0
    while "@" in text[at:at + 1] or text.find("@", at) >= 0:
        found = EMAIL_HERE.match(text, at) if at else None
        found = found or EMAIL.search(text, at)
        if not found:
            return
        yield found.span()
        at = found.end()


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the patterns alone find, by kind and then by place."""
    spans = [("email", *s) for s in _emails(text)]
    if re.search("[0-9]", text):
        small = lambda part: len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
        for m in CARD.finditer(text):
            if 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _notations(kind: str, mention: str) -> list[str]:
    """What other mentions of the same thing may read, without separators and leading zeros."""
    if kind == "email":
        name = mention.partition("@")[0].lower()
        return [name] if len(name) >= 5 and re.search("[0-9._-]", name) else []
    digits = _digits(mention) if kind in ("card", "phone") else ""
    return [digits[k:] for k in range(len(digits) - KEY_DIGITS + 1)]


def _other_mentions(text: str, spans: list[tuple[str, int, int]], known: dict[str, int]) -> list[tuple[int, int, str]]:
    """Places outside ``spans`` that look like one of them: long numbers, and name parts of ``known`` addresses."""
    found = []
    kinds = {kind for kind, _, _ in spans}
    if kinds & {"card", "phone"}:
        numbers = ((m.span(), _digits(m[0]).lstrip("0")) for m in NUMBER.finditer(text))
        found += [(*span, digits) for span, digits in numbers if len(digits) >= KEY_DIGITS]
    if "email" in kinds:
        names = ((m.start(), m[0].lower().rstrip(".")) for m in re.finditer(rf"{LOCAL}+", text))
        found += [(a, a + len(name), name) for a, name in names if name in known and not name.isdecimal()]
    taken = sorted((a, b) for _, a, b in spans)
    starts, ends = [a for a, _ in taken], np.maximum.accumulate([b for _, b in taken])
    free = lambda a, b: (k := np.searchsorted(starts, b)) == 0 or ends[k - 1] <= a
    return [x for x in found if free(x[0], x[1])]


def agree(own: np.ndarray, edges: np.ndarray, weights: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The likeliest label of each node by loopy sum-product message passing.

    ``own`` holds a log potential per node and label; an edge adds its weight
    if its two nodes have the same label.
    """
    source = np.concatenate([edges[:, 0], edges[:, 1]])
    target = np.concatenate([edges[:, 1], edges[:, 0]])
    gain = np.expm1(np.concatenate([weights, weights]))[:, None]
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, target, messages)
        out = belief[source] - messages[back]
        p = np.exp(out - out.max(axis=1, keepdims=True))
        new = np.log1p(gain * p / p.sum(axis=1, keepdims=True))
        new -= new.mean(axis=1, keepdims=True)
        moved = np.abs(new - messages).max(initial=0)
        messages = (new + messages) / 2
        if moved < 1e-4:
            break
    belief = own.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(axis=1)


def added_spans(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Mentions that the random field labels beyond the patterns' ``spans``."""
    known = {}
    for i, (kind, a, b) in enumerate(spans):
        for notation in _notations(kind, text[a:b]):
            known.setdefault(notation, i)
    others = _other_mentions(text, spans, known) if known else []
    if not others:
        return []
    places = [(a, b) for _, a, b in spans] + [(a, b) for a, b, _ in others]
    own = np.zeros((len(places), len(KINDS) + 1))
    own[range(len(spans)), [KINDS.index(kind) for kind, _, _ in spans]] = PATTERN
    own[len(spans):, -1] = NONE
    same = [(known[what], i) for i, (_, _, what) in enumerate(others, len(spans)) if what in known]
    chain = list(pairwise(sorted(range(len(places)), key=places.__getitem__)))
    labels = agree(own, np.array(same + chain), np.array([SAME_THING] * len(same) + [NEIGHBOUR] * len(chain)))
    return [(KINDS[k], a, b) for (a, b, _), k in zip(others, labels[len(spans):]) if k < len(KINDS)]


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


REPORT = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def _report(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        base = pattern_spans(text or "")
        counts = [sum(s[0] == kind for s in base) for kind in KINDS]
        rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(),
                     _joined(base + added_spans(text or "", base))))
    return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])


def redacted(text: str) -> str:
    """The text with every span replaced by its kind, as in ``[email]``; of overlapping ones the first."""
    base = pattern_spans(text)
    out, at = [], 0
    for kind, a, b in sorted(base + added_spans(text, base), key=lambda s: s[1:]):
        if a >= at:
            out += [text[at:a], f"[{kind}]"]
        at = max(at, b)
    return "".join(out) + text[at:]


def _redact(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: text if text is None else redacted(text))


def redact(text: Column) -> Column:
    """Column form of ``redacted``; NULL stays NULL."""
    return F.pandas_udf(_redact, "string")(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: counts of the patterns' finds, their SHA-256, and all spans.

    Spans read ``kind:start:end``, in characters with the end exclusive, and are
    joined by commas, by kind and start.  NULL texts count as empty, and repeated
    rows each have a row of their own.  A text is searched as a whole, in time
    proportional to its length.
    """
    found = F.pandas_udf(_report, REPORT)("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
