"""Personal data in texts: fixed patterns, plus spans found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers follow fixed rules.
Looser candidates (keys, unsigned phone numbers, written-out addresses,
identity numbers) are judged by labelers that vote or abstain: a strict
pattern, a gazetteer and the words around.  Expectation-maximisation
estimates from all votes in the corpus how far to trust each labeler, and
the resulting beliefs train the classifier that decides on each candidate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
BASE_KINDS = ("email", "ip", "card", "phone")

#: Candidates beyond the fixed patterns.
LOOSE = {
    "secret": re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+"),
    "phone": re.compile(r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
    "email": re.compile(r"(?<!\S)[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,64}(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]{1,20}){1,4}"),
    "identity": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])|(?<![A-Z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Z0-9])"),
}
KINDS = ("email", "ip", "card", "phone", "identity", "secret")
#: Words before a span that speak for personal data, and against it.
FOR = re.compile(
    r"(?:token|secret|passw\w*|key|auth\w*|bearer|credential\w*|phone|tel|call|mobile|fax|e-?mail|contact|write|reach|ssn|iban|account|card)"
    r"\W*(?:is|no|number|to|at|me)?\W*$", re.I)
AGAINST = re.compile(r"(?:version|isbn|issn|doi|page|error|commit|sha\d*|md5|checksum|hash|revision|license|figure|table|http\S*)\W*$", re.I)
#: Gazetteer: how keys of common services begin, mail domains, and reserved or test values.
KNOWN = re.compile(r"(?:AKIA|ASIA|AIza|gh[opsu]_|sk_live_|sk-|xox[abp]-|glpat-|eyJ)|gmail|yahoo|outlook|hotmail|\b(?:com|org|net|edu)\b")
HARMLESS = re.compile(r"^(?:0+|1234567890\d*|(?P<c>.)(?P=c)+|000-00-0000|000[ .-].*)$")
VOTERS = 3
FEATURES = "kind int, pattern int, known int, around int, long int, mixed int"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_emails(text: str) -> Iterator[Span]:
    """Addresses in order; each is sought around its @, so long texts without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def find_fixed(text: str) -> list[Span]:
    """All spans of the fixed patterns, by kind and then by start."""
    spans = list(find_emails(text))
    if not DIGIT.search(text):
        return spans
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (part.lstrip("0") or "0" for part in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def find_candidates(text: str, fixed: list[Span]) -> Iterator[tuple[Span, tuple[int, ...]]]:
    """Loose candidates that touch no fixed span, with what the labelers and the classifier look at.

    They may overlap each other; of equal spans the most specific kind comes first.
    """
    taken = sorted((a, b) for _, a, b in fixed)
    found = []
    if DIGIT.search(text):
        found = [(k, *m.span()) for k in ("identity", "phone", "secret") for m in LOOSE[k].finditer(text)]
    if "at)" in text or "at]" in text:
        found += [("email", *m.span()) for m in LOOSE["email"].finditer(text)]
    i = 0
    for kind, a, b in sorted(found, key=lambda s: (s[1], -s[2])):
        while i < len(taken) and taken[i][1] <= a:
            i += 1
        if i == len(taken) or taken[i][0] >= b:
            yield (kind, a, b), describe(text, kind, a, b)


def describe(text: str, kind: str, start: int, end: int) -> tuple[int, ...]:
    """Kind, the labelers' votes (1 for, -1 against, 0 abstains), and two traits of the span itself."""
    value, before = text[start:end], text[max(0, start - 30) : start]
    digits = sum(c.isdigit() for c in value)
    hexadecimal = re.fullmatch(r"[0-9a-fA-F]{32,}", value) is not None
    if kind == "secret":
        # Long random tokens have such runs of letters by chance, but hardly in one case.
        run = r"[A-Za-z]{12}" if len(value) <= 64 else r"[a-z]{12}|[A-Z]{12}"
        mixed = digits >= max(4, len(value) // 16) and sum(c.isalpha() for c in value) >= 4 and not re.search(run, value)
        pattern = 1 if mixed else -1
    else:
        pattern = 1 if kind in ("phone", "email") or value[3:4] == "-" or _iban(value) else -1
    known = -1 if HARMLESS.match(value) else 1 if KNOWN.search(value) else 0
    around = 1 if FOR.search(before) else -1 if AGAINST.search(before) else 0
    return KINDS.index(kind), pattern, known, around, int(len(value) >= 32), int(hexadecimal or digits * 2 >= len(value))


def _iban(value: str) -> bool:
    moved = value[4:] + value[:4]
    return value.isalnum() and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


@dataclass
class SpanClassifier:
    """Logistic classifier over a candidate's kind, votes and traits."""

    weights: np.ndarray
    threshold: float = 0.5

    def accepts(self, features: tuple[int, ...]) -> bool:
        return _encode(np.array([features])) @ self.weights > np.log(self.threshold / (1 - self.threshold))


def _encode(rows: np.ndarray) -> np.ndarray:
    """One column per kind, per labeler and answer, and per trait."""
    parts = [rows[:, :1] == np.arange(len(KINDS))]
    parts += [rows[:, 1 + v : 2 + v] == np.array([-1, 1]) for v in range(VOTERS)]
    return np.hstack([*parts, rows[:, 1 + VOTERS :] == 1]).astype(float)


def reliabilities(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns each pattern's belief that its spans are personal data, and each
    labeler's chance of voting for, against and not at all, given either truth.
    """
    belief = np.clip(0.5 + 0.25 * votes.sum(1), 0.05, 0.95)
    for _ in range(steps):
        share = np.stack([1 - belief, belief]) * counts
        prior = (share.sum(1) + 1) / (counts.sum() + 2)
        answers = np.stack([[((votes == a) * s[:, None]).sum(0) for a in (-1, 0, 1)] for s in share])
        # A few imagined votes say that a labeler is right more often than wrong.
        answers = answers + np.array([[4.0, 1.0, 1.0], [1.0, 1.0, 4.0]])[:, :, None]
        chance = answers / answers.sum(1, keepdims=True)
        logs = np.log(prior)[:, None] + sum(np.log(chance[:, votes[:, v] + 1, v]) for v in range(votes.shape[1]))
        belief = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    return belief, chance


def fit_classifier(features: np.ndarray, counts: np.ndarray) -> SpanClassifier:
    """Train on the beliefs that follow from the labelers' votes; without candidates nothing is accepted."""
    if not len(features):
        return SpanClassifier(np.full(len(KINDS) + 2 * VOTERS + 2, -1.0))
    belief, _ = reliabilities(features[:, 1 : 1 + VOTERS], counts)
    x, weights = _encode(features), np.zeros(_encode(features[:1]).shape[1])
    share = counts / counts.sum()
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - belief)) + 1e-3 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        weights = weights - np.linalg.solve(curve, slope)
    return SpanClassifier(weights)


def learn_spans(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Count how all candidates of the corpus look and were voted on, and train the classifier from these counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                if text:
                    seen.update(features for _, features in find_candidates(text, find_fixed(text)))
        columns = list(zip(*seen, strict=True)) or [()] * 6
        arrays = [pa.array(c, pa.int32()) for c in columns] + [pa.array(seen.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, names=[*(x.split()[0] for x in FEATURES.split(", ")), "n"])

    counted = docs.select(text_col).mapInArrow(count, f"{FEATURES}, n long")
    names = counted.columns[:-1]
    # One row for each combination of kind, votes and traits: at most a few hundred.
    rows = counted.groupBy(*names).agg(F.sum("n").alias("n")).orderBy(*names).toPandas().to_numpy(np.int64)
    return fit_classifier(rows[:, :-1], rows[:, -1].astype(float))


def find_spans(text: str, classifier: SpanClassifier) -> tuple[list[Span], list[Span]]:
    """(fixed, added) spans of one text; of overlapping accepted candidates the first one is added."""
    fixed, added = find_fixed(text), []
    for span, features in find_candidates(text, fixed):
        if (not added or span[1] >= added[-1][2]) and classifier.accepts(features):
            added.append(span)
    return fixed, added


def personal_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Column ``array<struct<kind, start, end, fixed>>`` of all spans in a whole text, by kind and start.

    Positions count characters; the end is exclusive.  A null text has none.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,fixed:boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            fixed, added = find_spans(text.as_py() or "", classifier)
            spans = [(*s, True) for s in fixed] + [(*s, False) for s in added]
            out.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
        return pa.array([[dict(zip(("kind", "start", "end", "fixed"), s, strict=True)) for s in row] for row in out], pa.list_(kind))

    return find(text)


def redacted(text: Column, classifier: SpanClassifier) -> Column:
    """Column of the text with each span replaced by its kind in capitals, such as ``<EMAIL>``; null stays null.

    Of overlapping spans the longest run is replaced once, named after its first span.
    """

    def clean(text: str) -> str:
        fixed, added = find_spans(text, classifier)
        out, end = [], 0
        for kind, a, b in sorted(fixed + added, key=lambda s: s[1:]):
            if a >= end:
                out += [text[end:a], f"<{kind.upper()}>"]
            end = max(end, b)
        return "".join([*out, text[end:]]) if out else text

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array((None if t is None else clean(t) for t in texts.to_pylist()), pa.string())

    return replace(text)
