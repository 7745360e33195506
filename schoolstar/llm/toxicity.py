"""Toxic documents, found by a small recurrent network over overlapping windows.

Each word enters with two inputs: how much more often the word occurs in toxic
documents, and how much more often its character sequences do, which also
speaks for respelled and inflected words. A bidirectional gated recurrent network reads 32
words at a time, attention weighs its states, and a document is as toxic as
its most toxic window. The network is trained in numpy on a bounded sample of
labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, STRIDE, HIDDEN = 32, 16, 8
WORD = re.compile(r"[^\W_]+")
CACHE_WORDS = 200_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def pieces_of(word: str) -> set[str]:
    padded = f"<{word}>"
    return {padded[i : i + 5] for i in range(max(1, len(padded) - 4))}


def contrast(texts: list[str], toxic: np.ndarray, items: Callable[[str], set[str]]) -> dict[str, float]:
    """How surely each item occurs in more toxic than other documents, if that is beyond chance: log-odds from 0 to 1."""
    inside, outside = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        if label:
            inside.update(items(text))
    # Only items of toxic documents can tell, so no others need counting.
    for text, label in zip(texts, toxic, strict=True):
        if not label:
            outside.update(inside.keys() & items(text))
    yes, no = toxic.sum() + 1.0, (1 - toxic).sum() + 1.0
    scores = {}
    for item, n in inside.items():
        total, others = n + outside[item], outside[item]
        expected = total * yes / (yes + no)
        # Likelihood ratio against the same rate in both: beyond 20, chance is ruled out for any vocabulary seen here.
        ratio = 2 * (n * np.log(n / expected) + (others * np.log(others / (total - expected)) if others else 0.0))
        if n > expected and ratio > 20:
            scores[item] = float(min(np.log((n + 0.5) / yes) - np.log((others + 0.5) / no), 5.0)) / 5
    return scores


class Network:
    """Gated recurrent units in both directions, attention pooling and a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.p = {}
        for way in ("f", "b"):
            self.p[f"W{way}"] = rng.normal(0, 0.5, (2, 3 * HIDDEN))
            self.p[f"U{way}"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            self.p[f"c{way}"] = np.zeros(3 * HIDDEN)
        self.p |= {"a": rng.normal(0, 0.3, 2 * HIDDEN), "o": rng.normal(0, 0.3, 2 * HIDDEN), "d": np.full(1, -1.0)}

    def read(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States (time, batch, hidden) over inputs (time, batch, 2)."""
        w, u, c = (self.p[k + way] for k in "WUc")
        h, states = np.zeros((x.shape[1], HIDDEN), x.dtype), np.empty((*x.shape[:2], HIDDEN), x.dtype)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            given, known = x[t] @ w + c, h @ u
            gates = 1 / (1 + np.exp(-(given[:, : 2 * HIDDEN] + known[:, : 2 * HIDDEN])))
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + r * known[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, new, known[:, 2 * HIDDEN :]))
            h = (1 - z) * new + z * h
            states[t] = h
        return states

    def forward(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Probability of each window, from inputs (time, batch, 2)."""
        steps = {way: [] for way in "fb"} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self.read(x, way, steps[way]) for way in "fb"], axis=2)
        focus = states @ self.p["a"]
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = (focus[:, :, None] * states).sum(axis=0)
        if keep is not None:
            keep.update(steps=steps, states=states, focus=focus, pooled=pooled)
        return 1 / (1 + np.exp(-(pooled @ self.p["o"] + self.p["d"])))

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss, by backpropagation through time."""
        k: dict = {}
        error = (self.forward(x, k) - y) / len(y)
        states, focus, pooled = k["states"], k["focus"], k["pooled"]
        g = {"o": pooled.T @ error, "d": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["o"]
        to_focus = focus * (((states - pooled) * to_pooled).sum(axis=2))
        g["a"] = np.einsum("tb,tbh->h", to_focus, states)
        to_states = focus[:, :, None] * to_pooled + to_focus[:, :, None] * self.p["a"]
        for half, way in enumerate("fb"):
            own, u = to_states[:, :, half * HIDDEN : (half + 1) * HIDDEN], self.p["U" + way]
            gw, gu, gc = (np.zeros_like(self.p[n + way]) for n in "WUc")
            dh = np.zeros_like(own[0])
            for t, before, z, r, new, known in reversed(k["steps"][way]):
                dh = dh + own[t]
                dn = dh * (1 - z) * (1 - new**2)
                dz, dr = dh * (before - new) * z * (1 - z), dn * known * r * (1 - r)
                given, kept = np.hstack([dz, dr, dn]), np.hstack([dz, dr, dn * r])
                gw, gu, gc = gw + x[t].T @ given, gu + before.T @ kept, gc + given.sum(axis=0)
                dh = dh * z + kept @ u.T
            g |= {"W" + way: gw, "U" + way: gu, "c" + way: gc}
        return g


class ToxicityModel:
    """Word and character scores with the network that reads them."""

    def __init__(self, texts: list[str], toxic: np.ndarray, steps: int = 400, seed: int = 0):
        self.words = contrast(texts, toxic, lambda text: set(words_of(text)))
        self.pieces = contrast(texts, toxic, lambda text: set().union(*map(pieces_of, set(words_of(text)))))
        self.known: dict[str, tuple[float, float]] = {}
        self.network = Network(seed)
        self.blank = 0.0
        if len(texts) and 0 < toxic.sum() < len(toxic):
            self.train(texts, toxic, steps, np.random.default_rng(seed))
        self.known.clear()
        self.network.p = {k: v.astype(np.float32) for k, v in self.network.p.items()}
        self.blank = float(self.network.forward(np.zeros((WINDOW, 1, 2), np.float32))[0])

    def inputs(self, word: str) -> tuple[float, float]:
        if (found := self.known.get(word)) is None:
            if len(self.known) >= CACHE_WORDS:
                self.known.clear()
            found = self.words.get(word, 0.0), max(self.pieces.get(p, 0.0) for p in pieces_of(word))
            self.known[word] = found
        return found

    def windows(self, text: str | None) -> np.ndarray:
        """(windows, 32, 2) inputs of all overlapping windows; at least one."""
        words = words_of(text)
        count = max(0, -(-(len(words) - WINDOW) // STRIDE)) + 1
        rows = np.zeros((WINDOW + (count - 1) * STRIDE, 2), np.float32)
        if words:
            rows[: len(words)] = list(map(self.inputs, words))
        return np.lib.stride_tricks.sliding_window_view(rows, WINDOW, axis=0)[::STRIDE].transpose(0, 2, 1)

    def train(self, texts: list[str], toxic: np.ndarray, steps: int, rng: np.random.Generator) -> None:
        cut = [self.windows(t) for t in texts]
        # A toxic document's label stands for its most telling window, another's for all of its windows.
        bad = np.stack([w[w.sum(axis=(1, 2)).argmax()] for w, y in zip(cut, toxic, strict=True) if y])
        good = np.concatenate([w[np.append(w.sum(axis=(1, 2)).argmax(), rng.integers(len(w)))] for w, y in zip(cut, toxic, strict=True) if not y])
        share = max(len(bad) / (len(bad) + len(good) / 2), 0.1)
        moved = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.network.p.items()}
        for step in range(1, steps + 1):
            n = int(128 * share) + 1
            x = np.concatenate([bad[rng.integers(len(bad), size=n)], good[rng.integers(len(good), size=128 - n)]])
            y = np.append(np.ones(n), np.zeros(128 - n))
            for name, g in self.network.gradients(x.transpose(1, 0, 2).astype(float), y).items():
                m, v = moved[name]
                m[...], v[...] = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                self.network.p[name] -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Of each text, the probability of its most toxic window."""
        out = np.full(len(texts), self.blank)
        waiting, owners, size = [], [], 0
        for i, text in enumerate([*texts, None]):
            if i < len(texts):
                windows = self.windows(text)
                # Windows without any telling word all score alike.
                telling = windows[windows.any(axis=(1, 2))]
                waiting.append(telling)
                owners.append(np.full(len(telling), i))
                size += len(telling)
            if size and (size >= 4096 or i == len(texts)):
                x, owner = np.concatenate(waiting), np.concatenate(owners)
                for a in range(0, len(x), 4096):
                    np.maximum.at(out, owner[a : a + 4096], self.network.forward(np.ascontiguousarray(x[a : a + 4096].transpose(1, 0, 2))))
                waiting, owners, size = [], [], 0
        return out.astype(float)


def learn_toxicity(labelled: DataFrame, sample: int = 3_000) -> ToxicityModel:
    """A model from rows (doc_id, text, toxic), toxic being 0 or 1.

    About ``sample`` documents, chosen by a hash of their id, reach the driver.
    """
    rows = labelled.where("toxic IS NOT NULL AND text IS NOT NULL")
    share = min(1.0, sample / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(1_000_000)) < share * 1_000_000)
    found = chosen.orderBy("doc_id").select("text", "toxic").toPandas().drop_duplicates()
    return ToxicityModel(found["text"].tolist(), found["toxic"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1; NULL and empty texts get that of harmless words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return docs.withColumn("score", score("text"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    text = docs.select(F.struct("*").alias("row"), "text")
    return score_toxicity(text, model).where(F.col("score") < threshold).select("row.*")
