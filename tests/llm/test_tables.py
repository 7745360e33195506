"""Operators on pages, vectors and token ids."""

import os
import time

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from schoolstar.llm import bpe, pages, vectors


def test_encoding_and_decoding_equal_the_tokenizer(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \n ", "It's 12 o'clock!!'s", "A<|endoftext|>b <|ENDOFTEXT|> ΣΑΣ é é É", "rare" * 30 + " rare", "x y", "x y", "x\x1cy\x1f z\x85w\u3000v", "e \u0301 e\u0301"]
    texts += [f"a{chr(c)}b{chr(c)}" for c in range(0x250)]
    docs = spark.createDataFrame([(i % 6, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    tokenizer = Tokenizer.from_file(path)
    want = []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((i % 6, len(ids), ids, tokenizer.decode(ids, skip_special_tokens=False)))
    # Blocks of one document, of a few, and of all.
    for block_chars in (1, 40, bpe.BLOCK_CHARS):
        found = bpe.decode_documents(bpe.encode_documents(docs, path, block_chars), path)
        assert sorted(map(tuple, found.collect())) == sorted(want)
    assert bpe.encode_documents(docs.limit(0), path).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    values = np.vstack([base, base[:25] + rng.normal(scale=0.12, size=(25, 16)), base[:5]]).astype("float32")
    rows = [(i, v.tolist(), i % 40 % 2) for i, v in enumerate(values)]
    odd = [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, base[0].tolist(), None), (94, [1.0, None], 0), (95, [], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vectors.near_vectors(frame).collect()}
    unit = values.astype(float) / np.linalg.norm(values.astype(float), axis=1, keepdims=True)
    labels = np.arange(len(values)) % 40 % 2
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    assert [found[i].n_links for i in range(len(values))] == (close.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(90, 96))


def test_main_text(spark):
    article = "<body><nav>Menu</nav><article><h1>A &amp; B</h1><p>One<br>two\n three<p>Four</article><div>Beside</div>"
    shared = "Welcome to this site and please read all of our many rules before going on"
    rows = [(1, "http://a.org/1", article), (2, None, None), (3, "", "")]
    rows += [(i, "http://b.org/x", f"<div>{shared}</div><p>{' '.join(f'own{i}w{k}' for k in range(15))}</p>") for i in (4, 5)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.main_text(frame).collect()}
    assert found[1] == "A & B\nOne two three\nFour"
    assert found[2] == found[3] == ""
    assert "Welcome" not in found[4] and found[4].startswith("own4w0 own4w1") and found[5].endswith("own5w14")


def test_copies_of_unmarked_pages_keep_their_text(spark):
    shared = "Welcome to this site and please read all of our many rules before going on"
    story = [f"story{k}" for k in range(60)]
    edited = [*story[:20], "other", *story[21:45], "changed", *story[46:]]
    other = [f"news{k}" for k in range(60)]
    bodies = [story, story, edited, other]
    rows = [(i, f"http://a.org/{i}", f"<body><div>{shared}</div><p>{' '.join(b)}</p></body>") for i, b in enumerate(bodies)]
    alone = f"<p>{' '.join(story)}</p>"
    rows += [(10, "http://b.org/1", alone), (11, "http://b.org/2", alone), (12, "http://c.org/1", alone), (12, "http://c.org/1", alone)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r.page_id, r.text) for r in pages.main_text(frame).collect())
    want = [*enumerate(map(" ".join, bodies)), *((i, " ".join(story)) for i in (10, 11, 12, 12))]
    assert found == want


def test_articles_lose_notices_that_pages_of_their_host_repeat(spark):
    notice = "<div>Join our readers today</div><ul><li>Read five more stories for free</li><li>Sign up now</li></ul>"
    quote = "<blockquote>We will not say any more about this matter until the court has ruled</blockquote>"
    bodies = [f"<p>{' '.join(f'own{i}w{k}' for k in range(40))}</p>{quote}" for i in range(3)]
    rows = [(i, f"http://a.org/{i}", f"<article>{body}{notice}</article>") for i, body in enumerate(bodies)]
    # A copy, a page of another host, and a story in plain blocks that stands twice under two headlines.
    rows += [(3, "http://a.org/3", rows[0][2]), (4, "http://b.org/4", rows[0][2])]
    rows += [(i, f"http://c.org/{i}", f"<article><h1>Headline {i}</h1><div>{STORY}</div></article>") for i in (5, 6)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text.split("\n") for r in pages.main_text(frame).collect()}
    assert all(len(found[i]) == 2 and found[i][1].startswith("We will not") for i in range(4))
    assert found[4][2:] == ["Join our readers today", "Read five more stories for free", "Sign up now"]
    assert found[5] == ["Headline 5", STORY] and found[6] == ["Headline 6", STORY]


def test_shared_blocks_equal_brute_force():
    rng = np.random.default_rng(5)
    lines = [(int(rng.integers(2)), page, rng.integers(3, size=rng.integers(1, 20)).tolist()) for page in range(40)]
    rows = [(host, line[at : at + pages.RUN], page, at, page % 3 > 0) for host, page, line in lines for at in range(len(line))]
    rows = sorted(rows + rows[:50])
    want = set()
    for host, suffix, page, at, loose in rows:
        others = [other for h, other, p, *_ in rows if h == host and p != page]
        depth = max(len(os.path.commonprefix([suffix, other])) for other in others)
        if loose and depth:
            want.add((page, at, depth))
    columns = ["host", "suffix", "page", "at", "loose"]
    batches = [pd.DataFrame(rows[i : i + 7], columns=columns) for i in range(0, len(rows), 7)]
    found = [tuple(row) for part in pages.shared_blocks(batches) for row in part.itertuples(index=False)]
    assert sorted(found) == sorted(want)


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><article>Story</article></body>',
    '<body class="sidebar"><article>Story</article></body>',
    '<div id="page" class="with-banner"><article>Story</article></div>',
    '<div class="wide banner"><div><article>Story</article></div></div>',
    '<article class="post social-science">Story</article>',
    '<main class="social"><div class="post-related-science">Story</div></main>',
    '<form id="all"><main>Story</main></form>',
    '<article>Story<div class="wide ad">Buy</div><div id=cookie-notice>Cookies</div></article>',
    '<article>Story</article><section class="comments"><article>Reply</article></section>',
])
def test_class_names_do_not_hide_articles(page):
    assert pages.article_blocks(page) == ["Story"]


def test_class_names_do_not_hide_unmarked_pages():
    page = '<html class="nav"><body class="has-sidebar menu"><div class="with-banner">Story</div><div class="sidebar">Links</div></body></html>'
    assert pages.blocks(page) == [("Story", False)]


STORY = " ".join(f"word{i}" for i in range(40))


@pytest.mark.parametrize("page", [
    '<div>{}</div><section class="comments"><article>Reply one</article><article>Reply two</article></section>',
    '<div>{}</div><article class="comment">Reply one</article><article class="comment">Reply two</article>',
    '<div>{}</div><aside><article>Read this too</article></aside>',
    '<div>{}</div><div><article>Read this too</article></div>',
    '<!-- <article>old</article> --><div>{}</div>',
    '<script>"<article>"</script><div>{}</div>',
])
def test_articles_beside_the_story_do_not_replace_it(spark, page):
    html = page.format(STORY)
    assert pages.article_blocks(html) is None
    found = pages.main_text(spark.createDataFrame([(1, "http://a.org/1", html)], "page_id long, url string, html string")).first()
    assert found.text.startswith(STORY) and "Reply" not in found.text


@pytest.mark.parametrize("name", ["comment-list", "commentlist", "disqus_thread", "ad-container", "sponsored", "advertisement-box", "post-comments"])
def test_common_names_of_comments_and_adverts(name):
    assert pages.article_blocks(f'<article>Story<div class="{name}">Other</div><div id="{name}">Other</div></article>') == ["Story"]


@pytest.mark.parametrize("unit", ["<a ", "<", "<!-- ", "<b>x</b>", "<p>x"])
def test_long_pages_take_time_in_proportion(unit):
    def seconds(size):
        page = "<article>" + (unit * (size // len(unit) + 1))[:size]
        started = time.process_time()
        pages.blocks(page)
        return time.process_time() - started

    assert min(seconds(400_000) for _ in range(2)) < 6 * min(seconds(100_000) for _ in range(2)) + 0.05
