"""Operators on conversations and on the order of text. All turns and texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from math import log10

import pytest

from schoolstar.llm import conversations, middles, ngrams


def tree_of(rebuilt):
    """The prefix tree by plain counting."""
    nodes = {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for path, ids in nodes.items():
        under = [p for p in nodes if p[: len(path)] == path]
        childless = [p for p in under if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in nodes)]
        ends = ",".join(str(c) for c in sorted(ids) if len(rebuilt[c]) == len(path))
        rows.add((
            min(ids), len(path), min(nodes[path[:-1]]) if path else None, len(ids), sum(len(p) == len(path) + 1 for p in under), len(childless),
            sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in under if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("trie_turns", [3, 200_000])
def test_prefix_tree_equals_plain_counting(spark, monkeypatch, trie_turns):
    monkeypatch.setattr(conversations, "TRIE_TURNS", trie_turns)
    draw = random.Random(4)
    rebuilt = {c: [(draw.choice("ab"), draw.choice(["", "é", "hello"])) for _ in range(draw.choice([0, 1, 2, 5, 9]))] for c in range(120)}
    rebuilt |= {c: rebuilt[7][:] for c in range(200, 240)} | {c: [("a", "same")] * (c - 299) for c in range(300, 312)}
    frame = spark.createDataFrame(list(rebuilt.items()), "conv_id long, turns array<struct<role: string, text: string>>").repartition(5)
    found = list(map(tuple, conversations.prefix_tree(frame).collect()))
    assert len(found) == len(set(found)) and set(found) == tree_of(rebuilt)


def test_turns_are_ordered_and_nulls_become_empty(spark):
    rows = [(1, 2, "b", "x", 0), (1, None, None, None, 0), (1, 2, "a", "y", 0), (None, 1, "a", "z", 0), (2, 1, "a", "z", 0), (2, 1, "a", "z", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns int")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in conversations.ordered_turns(table).collect()}
    assert found == {1: [("", ""), ("a", "y"), ("b", "x")], 2: [("a", "z"), ("a", "z")]}
    assert conversations.prefix_tree(conversations.ordered_turns(table.limit(0))).count() == 0


TEXTS = [None, "", " ", "  a", "a b\n", "one", "é ü ö x", "has <P> inside", "\n\n", "a\x1cb c"]


def cut_plainly(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    i, j = sorted((a % (len(tokens) + 1), b % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:i], tokens[i:j], tokens[j:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return doc_id, len(tokens), "plain", None, None, text
    if d % 100 < 80:
        return doc_id, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("batch_chars", [5, 2_000_000])
def test_middles_equal_plain_cutting(spark, monkeypatch, batch_chars):
    monkeypatch.setattr(middles, "BATCH_CHARS", batch_chars)
    draw = random.Random(1)
    texts = TEXTS * 3 + ["".join(draw.choice("ab é\n\t") for _ in range(draw.randrange(300))) for _ in range(200)] + ["long text " * 50_000]
    rows = [*enumerate(texts), (None, "no id here"), (5, "same id"), (5, "same id")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n int")
    found = middles.fill_in_middle(docs)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str(cut_plainly(*row)) for row in rows)
    restored = found.select("doc_id", middles.original_text(found["output"], found["form"]))
    assert sorted(map(str, map(tuple, restored.collect()))) == sorted(str((i, t or "")) for i, t in rows)
    assert middles.fill_in_middle(docs.limit(0)).count() == 0


def test_cuts_at_line_ends(spark):
    text = "one two\nthree\n\nfour"
    found = middles.fill_in_middle(spark.createDataFrame([(i, text) for i in range(60)], "doc_id long, text string"), "line", share=100).collect()
    assert {r.n for r in found} == {4}
    assert {r.prefix_chars for r in found} == {0, 8, 14, 15, 19}


def likelihoods(rows):
    """The model of word pairs by plain counting: (tokens, known tokens, training tokens, base score, score) of each text."""
    texts = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), "\n"] for _, text, _ in rows]
    train = [words for words, (_, _, held) in zip(texts, rows, strict=True) if not held]
    words = Counter(w for t in train for w in t)
    pairs = Counter(pair for t in train for pair in zip(["\n", *t], t, strict=False))
    follows = Counter(b for _, b in pairs)
    n, v = sum(words.values()), len(words)
    off, off_follows = (ngrams.discounts(tuple(list(c.values()).count(i) for i in (1, 2, 3, 4))) for c in (pairs, follows))
    left = {a: 0 for a in words}
    for (a, _), c in pairs.items():
        left[a] += off[min(c, 3)]

    def alone(b):
        rest = sum(off_follows[min(c, 3)] for c in follows.values()) / (v + 1)
        return (follows[b] - off_follows[min(follows[b], 3)] + rest) / len(pairs) if pairs else 1 / (v + 1)

    def after(a, b):
        if not words[a]:
            return alone(b)
        return (pairs[a, b] - off[min(pairs[a, b], 3)] + left[a] * alone(b)) / words[a]

    if words:
        assert abs(sum(after("\n", b) for b in words) + after("\n", "unseen") - 1) < 1e-9
    for t in texts:
        base = sum(log10((words[w] + 1) / (n + v + 1)) for w in t)
        yield len(t), sum(words[w] > 0 for w in t), n, base, sum(log10(after(a, b)) for a, b in zip(["\n", *t], t, strict=False))


@pytest.mark.parametrize(("block_bytes", "held"), [(300, 0.3), (16_000_000, 0.3), (16_000_000, 1)])
def test_likelihoods_equal_plain_counting(spark, block_bytes, held):
    draw = random.Random(6)
    vocabulary = ["The", "the", "É", "é", "a\x00", "a", "b\x1cc", *(f"w{i}" for i in range(60))]
    texts = [" ".join(draw.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=draw.randrange(40))) for _ in range(150)]
    texts += [None, "", " \n", texts[0], texts[0], "never seen words", "the " * 3000]
    rows = [(i, text, draw.random() < held) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = ngrams.score_documents(docs, block_bytes).orderBy("doc_id").collect()
    assert [(r.doc_id, r.held_out) for r in found] == [(i, h) for i, _, h in rows]
    for r, want in zip(found, likelihoods(rows), strict=True):
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[:3]
        assert (r.base_score, r.score) == pytest.approx(want[3:], rel=1e-9)
    assert ngrams.score_documents(docs.limit(0)).count() == 0
