"""The languages of each document, as a mixture estimated from character trigrams.

Trigram frequencies per language are learned from labelled documents. A text
is cut into stretches of 32 trigrams; expectation-maximisation estimates what
share of them each language of a set produced, and a language joins the set
only when the likelihood it adds exceeds the penalty for one more share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
STRETCH = 32
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str) -> np.ndarray:
    """Bucket of every trigram that holds a letter; what is no letter counts as a space."""
    codes = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    known = letters()[codes]
    codes = np.where(known, codes, 32).astype(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)
    return mixed[known[:-2] | known[1:-1] | known[2:]].astype(np.int64)


def learn_languages(labelled: DataFrame, sample: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each trigram bucket in each, from rows (doc_id, text, lang).

    About ``sample`` whole documents, chosen by a hash of their id, are enough
    for the trigram frequencies; fewer are all used.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    share = min(1.0, sample / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                counts = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                counts += np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": counts[seen]})

    counted = chosen.select("text", "lang").mapInPandas(count, "lang string, bucket int, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(table["lang"].unique())
    counts = np.full((len(langs), BUCKETS), 0.5)
    for k, lang in enumerate(langs):
        own = table[table["lang"] == lang]
        counts[k, own["bucket"]] += own["n"]
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32).copy()


def mixture(stretches: np.ndarray, chosen: list[int]) -> tuple[np.ndarray, float]:
    """Shares of the ``chosen`` languages and the log-likelihood that they reach."""
    scores = stretches[:, chosen]
    top = scores.max(axis=1, keepdims=True)
    odds = np.exp(scores - top)
    shares = np.full(len(chosen), 1 / len(chosen))
    for _ in range(30):
        joint = odds * shares
        shares = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
    return shares, float((np.log((odds * shares).sum(axis=1)) + top[:, 0]).sum())


def languages_of(text: str | None, log_p: np.ndarray) -> dict[int, float]:
    """Share of each language in the text; empty without letters."""
    found = trigrams(text or "")
    if not len(found) or not log_p.size:
        return {}
    stretches = np.add.reduceat(log_p[found], np.arange(0, len(found), STRETCH), axis=0).astype(np.float64)
    alone = stretches.sum(axis=0)
    chosen = [int(alone.argmax())]
    best, shares = alone.max(), np.ones(1)
    penalty = 3 + np.log(len(stretches)) / 2
    # No set of languages can explain a stretch better than its best language does.
    while stretches.max(axis=1).sum() - best > penalty and len(chosen) < stretches.shape[1]:
        rest = [k for k in range(stretches.shape[1]) if k not in chosen]
        current = stretches[:, chosen].max(axis=1)
        gains = np.maximum(stretches[:, rest] - current[:, None], 0).sum(axis=0)
        more = [*chosen, rest[int(gains.argmax())]]
        new_shares, likelihood = mixture(stretches, more)
        if likelihood - best <= penalty:
            break
        chosen, shares, best = more, new_shares, likelihood
    return dict(zip(chosen, shares.tolist(), strict=True))


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], *keep: str) -> DataFrame:
    """``docs`` as (doc_id, the columns ``keep``, lang_pred, score, mixture).

    lang_pred has the largest share, which is the score; mixture maps each
    language found to its share. Texts that are NULL or have no letters get
    ``und``, score 0 and an empty mixture.
    """
    langs, log_p = model
    shared = docs.sparkSession.sparkContext.broadcast(log_p)

    @F.pandas_udf("lang_pred string, score double, mixture map<string,double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shares = languages_of(text, shared.value)
            top = max(shares, key=shares.get) if shares else None
            rows.append((
                UNKNOWN if top is None else langs[top], min(1.0, shares.get(top, 0.0)),
                {langs[k]: share for k, share in shares.items()},
            ))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "mixture"])

    return docs.select("doc_id", *keep, predict("text").alias("p")).select("doc_id", *keep, "p.*")


def held_out(doc_id: str) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2, F.lit(False))
