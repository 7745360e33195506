"""Personal data in text: fixed patterns, and further spans by weak supervision.

E-mail and IP addresses, card and phone numbers with a definite form are
always reported. For looser candidates (written-out addresses, phone numbers
without a country code, account numbers) three labelers vote: a strict
pattern, a gazetteer of endings and prefixes, and the words before the
candidate. Expectation-maximisation over the votes of all documents estimates
how far each labeler can be trusted; its verdicts train the logistic span
classifier that decides. Votes and features take few values, so both models
are fitted on a small table of counts over the whole corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
LOOSE = ["address", "number", "account"]
SPANS = "array<struct<kind:string,start:int,end:int>>"

EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CANDIDATES = {
    "address": re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[](?:at|AT)[)\]] ?[\w-]{1,63}(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[\w-]{2,63})+"),
    "number": re.compile(r"(?<![\w.+-])\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-][0-9]{3,6}(?![\w-])"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?(?!\w)"),
}
STRICT = {
    "address": re.compile(r"[(\[](?:dot|DOT)[)\]]"),
    "number": re.compile(r"\(?0?[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"),
    "account": re.compile(r"[A-Z]{2}[0-9]{2}[ 0-9]+$"),
}
# Common address endings, trunk prefixes, and the countries of account numbers.
GAZETTEER = {
    "address": ("com", "org", "net", "edu", "de", "fr", "es", "uk", "io"),
    "number": ("0", "(0", "555", "800", "(800"),
    "account": ("DE", "FR", "ES", "GB", "IT", "NL", "BE", "AT", "CH", "PL", "PT", "IE"),
}
# Words that speak for and against personal data when they stand before it.
FOR = re.compile(r"(?i)mail|contact|phone|tel|call|mobile|fax|iban|account|konto|compte|cuenta|reach|write")
AGAINST = re.compile(r"(?i)version|isbn|issn|order|ticket|serial|page|figure|table|build|part no")


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def name_length(text: str, end: int, at: int) -> int:
    """Characters of an address name that stand before ``at``, from ``end`` on; looks no further back than twice their number."""
    reach = 32
    while True:
        start = max(end, at - reach)
        length = EMAIL_NAME.match(text[start:at][::-1]).end()
        if length < at - start or start == end:
            return length
        reach *= 2


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each ``@`` so that long words cost no more than their length."""
    end = 0
    for found in EMAIL_DOMAIN.finditer(text):
        name = name_length(text, end, found.start())
        if name:
            yield found.start() - name, found.end()
            end = found.end()


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every span with a definite form."""
    spans = [(a, b, "email") for a, b in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            spans.append((m.start(), m.end(), "card"))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c in "0123456789" for c in m[0]) <= 15:
            spans.append((m.start(), m.end(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def loose_spans(text: str, fixed: list[tuple[int, int, str]]) -> list[tuple[int, int, str, tuple[int, ...]]]:
    """(start, end, kind, features) of candidates that touch no fixed span."""
    starts, reached = [a for a, _, _ in fixed], list(accumulate((b for _, b, _ in fixed), max))
    out = []
    for number, (kind, pattern) in enumerate(CANDIDATES.items()):
        if kind == "address" and not any(mark in text for mark in ("at)", "at]", "AT)", "AT]")):
            continue
        for m in pattern.finditer(text):
            earlier = bisect_left(starts, m.end())
            if earlier and reached[earlier - 1] > m.start():
                continue
            before, words = text[max(0, m.start() - 30) : m.start()], GAZETTEER[kind]
            listed = m[0].endswith(words) if kind == "address" else m[0].startswith(words)
            votes = (
                1 if STRICT[kind].search(m[0]) else -1,
                1 if listed else 0,
                -1 if AGAINST.search(before) else 1 if FOR.search(before) else 0,
            )
            out.append((m.start(), m.end(), kind, (number, *votes, min(3, len(m[0]) // 8))))
    return out


def vote_table(docs: DataFrame) -> dict[tuple[int, ...], int]:
    """How often each combination of kind, votes and length occurs in all documents."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text:
                    seen.update(s[3] for s in loose_spans(text, fixed_spans(text)))
        yield pd.DataFrame({"features": pd.Series(map(list, seen), dtype=object), "n": pd.Series(seen.values(), dtype="int64")})

    counted = docs.select("text").mapInPandas(count, "features array<int>, n long")
    rows = counted.groupBy("features").agg(F.sum("n").alias("n")).collect()  # at most 3 * 2 * 2 * 3 * 4 rows
    return {tuple(features): n for features, n in rows}


def fit(table: dict[tuple[int, ...], int], rounds: int = 50) -> set[tuple[int, ...]]:
    """The feature combinations that the trained span classifier takes for personal data."""
    if not table:
        return set()
    keys = sorted(table)
    x, n = np.array(keys), np.array([table[k] for k in keys], float)
    votes = x[:, 1:4]
    # Labelers are right more often than not: start from their majority.
    truth = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    for _ in range(rounds):
        prior = (n @ truth + 1) / (n.sum() + 2)
        log_odds = np.full(len(x), np.log(prior / (1 - prior)))
        for labeler in range(votes.shape[1]):
            for vote in (-1, 0, 1):
                cast = votes[:, labeler] == vote
                yes = ((n * truth)[cast].sum() + 1 + (vote > 0)) / (n @ truth + 4)
                no = ((n * (1 - truth))[cast].sum() + 1 + (vote < 0)) / (n @ (1 - truth) + 4)
                log_odds[cast] += np.log(yes / no)
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    design = np.column_stack([np.ones(len(x)), votes, x[:, [4]] / 3, *(x[:, 0] == k for k in range(len(LOOSE)))]).astype(float)
    weights = np.zeros(design.shape[1])
    for _ in range(25):  # Newton steps on the weighted logistic loss
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (n * (truth - p)) - weights
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + np.eye(len(weights))
        weights += np.linalg.solve(curve, gradient)
    return {k for k, score in zip(keys, design @ weights, strict=True) if score > 0}


def pii_spans(text: str | None, accepted: set[tuple[int, ...]]) -> list[tuple[str, int, int]]:
    """(kind, start, end) in text order: all fixed spans and the accepted looser ones."""
    if not text:
        return []
    fixed = fixed_spans(text)
    more = [s[:3] for s in loose_spans(text, fixed) if s[3] in accepted]
    order = [*KINDS, *LOOSE]
    return [(kind, a, b) for a, b, kind in sorted([*fixed, *more], key=lambda s: (s[0], order.index(s[2])))]


def find_pii(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc_id, spans): kind, start and exclusive end in code points.

    NULL and empty texts have no spans; repeated rows are reported each.
    """
    accepted = fit(vote_table(docs))

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in pii_spans(t, accepted)] for t in texts], dtype=object)

    return docs.select("doc_id", spans("text").alias("spans"))


def mask_pii(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; n_chars follows the text."""
    accepted = fit(vote_table(docs))

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t, pii_spans(t, accepted)) for t in texts], dtype=object)

    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def mask(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with spans named instead of shown; overlapping ones share the first's name."""
    if not spans:
        return text
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def pii_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each fixed kind counted, a digest of them, and all spans as text."""
    fixed = F.filter("spans", lambda s: s["kind"].isin(KINDS))
    counts = [F.size(F.array_remove("spans.kind", k)) for k in KINDS]
    counts = [(F.size("spans") - n).cast("long").alias(f"n_{k}") for k, n in zip(KINDS, counts, strict=True)]
    return find_pii(docs).select(
        "doc_id", *counts, F.sha2(joined_spans(fixed), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans")
    )
