"""The main text of web pages, without what surrounds it.

Most pages mark their article. An article that holds little of what a page
shows, such as a teaser beside the story, or stands among comments or adverts
marks nothing. Inside articles, markup names most of what does not belong to
them. The rest is found by repetition: the suffixes of all pages of a host, as
sequences of text blocks, are sorted, and each is compared with its neighbours.
Blocks that other pages repeat are notices or menus, unless their element marks
them as prose, or most of the article is repeated: then the page is a copy.

Where no article is marked, text that pages of a host repeat is boilerplate word
by word: all token streams are compared to a fixed depth, passages that distinct
pages share are removed, and unique runs stay. Copies and near copies of a page
count as one page, so they keep their text.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolstar.llm.tables import linked_components, lookup, stored

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
# Elements whose text is never shown, and those around or between articles.
SILENT = {"script", "style", "template", "noscript", "svg", "iframe", "textarea", "title", "head"}
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Class names, ids and roles of surroundings, alone or joined with each other as in "cookie-notice".
REMARKS = r"(?:comments?|commentlist|disqus|repl(?:y|ies)|respond)"
NAMES = (
    r"(?:ads?|advert[a-z]*|sponsor(?:ed|s)?|banner|sidebar|menu|nav[a-z]*|breadcrumbs?|cookies?|"
    rf"notice|consent|related|share|social|promo|newsletter|footer|complementary|{REMARKS})"
)
# Words that may stand before and after such names without changing their meaning.
BEFORE = r"(?:(?:site|page|post|article|main|top|bottom|left|right|user|reader)[-_]+)?"
AFTER = r"(?:list|container|box|wrapper|area|section|block|slot|widget|thread|bar|links?|form|item|body|content|text)"
SURROUNDING = re.compile(rf"{BEFORE}{NAMES}(?:[-_]+(?:{NAMES}|{AFTER}))*")
REMARK = re.compile(rf"{BEFORE}{REMARKS}(?:[-_]+(?:{REMARKS}|{AFTER}))*")
NAMED = re.compile(r"(?i)(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
# Elements that hold the page or its article, whatever their names say.
HOLDERS = {"html", "body", "main", "article"}
# Elements for the sentences of an article; notices and menus stand in others.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "caption", "td", "th", "dt", "dd"}
# An article is the page's own if other visible text is at most so many times as long.
OUTSIDE = 3
# Tokens that distinct pages must share in a row to count as boilerplate.
RUN = 12
# Share of all their three-token runs that near copies have in common: about three quarters of each text.
COPY = 0.6
# Each band joins two of the smallest hashes of a page; near copies agree in some band.
BANDS = 16
FACTORS = np.random.default_rng(1).integers(1, 2**63, size=(BANDS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def host_name() -> Column:
    """The host in column ``url``."""
    return F.coalesce(F.regexp_extract("url", r"^[a-z]+://([^/?#]*)", 1), F.lit(""))


def copy_id() -> Column:
    """What all copies of a page on one host have in common."""
    return F.xxhash64(host_name(), "html")


def named(attributes: str, names: re.Pattern) -> bool:
    """Whether a whole class name, id or role is one of ``names``."""
    return any(names.fullmatch(name) for m in NAMED.finditer(attributes) for name in "".join(filter(None, m.groups())).lower().split())


def article_blocks(page: str | None, passages: Iterable[tuple[int, int]] = ()) -> list[str] | None:
    """The text blocks of a page's articles; None if the text of the page lies elsewhere.

    ``passages`` (first block, number of blocks) are those that other pages
    repeat. Notices and menus among them are left out.
    """
    found = article(page)
    if found is None:
        return None
    words = [block.count(" ") + 1 for block, _ in found]
    repeated = {i for at, depth in passages if sum(words[at : at + depth]) >= RUN for i in range(at, at + depth)}
    if 2 * sum(words[i] for i in repeated) > sum(words):
        repeated = set()
    return [block for i, (block, prose) in enumerate(found) if prose or i not in repeated]


def article(page: str | None) -> list[tuple[str, bool]] | None:
    """The text blocks of a page's articles and whether each is marked as prose; None if its text lies elsewhere.

    Surroundings that hold articles of their own, such as comments, are left
    out, unless the page shows nothing else: then they only wrap it.
    """
    shown = placed_blocks(page)
    own = [(block, prose) for block, inside, prose in shown if inside]
    length = sum(len(block) for block, _ in own)
    if sum(len(block) for block, _, _ in shown) - length > OUTSIDE * length:
        return None
    return own or [(block, prose) for block, inside, prose in placed_blocks(page, wrapped=True) if inside]


def blocks(page: str | None) -> list[tuple[str, bool]]:
    """The text blocks of a page in order and whether each lies in an article."""
    return [(block, inside) for block, inside, _ in placed_blocks(page)]


def placed_blocks(page: str | None, wrapped: bool = False) -> list[tuple[str, bool, bool]]:
    """The text blocks of a page in order, whether each lies in an article, and whether in an element for prose;
    white space collapsed, outside of everything marked as surroundings.

    With ``wrapped``, an article is shown even if an element around it is marked so.
    """
    out: list[tuple[str, bool, bool]] = []
    text: list[str] = []
    open_tags: list[tuple[str, bool, bool, bool]] = []  # name; so far: hidden, in an article, in prose
    at, page = 0, page or ""
    last = page.rfind(">") + 1
    inside = prose = False

    def close_block() -> None:
        if block := " ".join(references.unescape("".join(text)).split()):
            out.append((block, inside, prose))
        text.clear()

    while at < len(page):
        # No tag ends after the last ">", so none is looked for there.
        tag = TAG.search(page, at, last) if at < last else None
        start = tag.start() if tag else len(page)
        hidden, inside, prose = open_tags[-1][1:] if open_tags else (False, False, False)
        if start > at and not hidden:
            text.append(page[at:start] if tag else page[at:].partition("<!--")[0])
        if not tag or (tag[0].startswith("<!--") and not tag[0].endswith("-->")):
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_block()
        elif name == "br":
            text.append(" ")
        if tag[1]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if depth is not None:
                del open_tags[depth:]
        elif name not in EMPTY and name not in INLINE and not tag[3].endswith("/"):
            if name == "p" and open_tags and open_tags[-1][0] == "p":
                open_tags.pop()
            if name in SILENT and name != "head":
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            around = name in SILENT or name in AROUND or (name == "header" and not inside)
            around = around or (named(tag[3], SURROUNDING) if name not in HOLDERS else name == "article" and named(tag[3], REMARK))
            if wrapped and not inside and name in ("article", "main"):
                hidden = False
            holds = name in ("article", "main")
            open_tags.append((name, hidden or around, inside or holds, name in PROSE or (prose and not holds)))
    close_block()
    return out


def block_suffixes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every suffix of each page's sequence of blocks, each block as a number.

    RUN blocks hold RUN words at least, so no suffix needs more of them; what
    follows is found from later suffixes. ``loose`` says whether the page's
    article has blocks outside of prose.
    """
    for batch in batches:
        rows = []
        for host, page, html in zip(batch["host"], batch["page"], batch["html"], strict=True):
            found = article(html)
            loose = any(not prose for _, prose in found or ())
            texts = [block for block, *_ in (blocks(html) if found is None else found)]
            line = [int.from_bytes(blake2b(t.encode(errors="replace"), digest_size=8).digest(), "little", signed=True) for t in texts]
            rows += [(host, line[at], line[at : at + RUN], page, at, loose) for at in range(len(line))]
        yield pd.DataFrame(rows, columns=["host", "block", "suffix", "page", "at", "loose"])


def shared_blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many blocks each suffix of a page with loose blocks begins with that another page of the host repeats.

    The suffixes come sorted, so the nearest ones of other pages before and
    after a suffix have most in common with it.
    """

    def common(a: tuple, b: tuple | None) -> int:
        if b is None or a[0] != b[0]:
            return 0
        return next((i for i, (x, y) in enumerate(zip(a[1], b[1], strict=False)) if x != y), min(len(a[1]), len(b[1])))

    last = other = None  # the latest suffix, and the latest of another page than that
    waiting: list[tuple[tuple, int]] = []  # suffixes that no other page's has followed yet
    found: list[tuple[int, int, int]] = []

    def settle(following: tuple | None) -> None:
        depths = [(row, max(depth, common(row, following))) for row, depth in waiting if row[4]]
        found.extend((row[2], row[3], depth) for row, depth in depths if depth)
        waiting.clear()

    for batch in batches:
        suffixes = map(tuple, batch["suffix"])
        for row in zip(batch["host"], suffixes, batch["page"], batch["at"], batch["loose"], strict=True):
            if row == last:
                continue
            if last and row[2] != last[2]:
                settle(row)
                other = last
            waiting.append((row, common(row, other)))
            last = row
        yield pd.DataFrame(found, columns=["page", "at", "depth"])
        found.clear()
    settle(None)
    yield pd.DataFrame(found, columns=["page", "at", "depth"])


def repeated_passages(pages: DataFrame) -> DataFrame:
    """(page, passages) of pages whose article has blocks outside of prose: what other pages of the host repeat.

    A passage is its first block and its number of blocks. Suffixes that begin
    with the same block meet in one task, which streams through them.
    """
    suffixes = pages.select(F.xxhash64(host_name()).alias("host"), copy_id().alias("page"), "html").mapInPandas(
        block_suffixes, "host long, block long, suffix array<long>, page long, at int, loose boolean"
    )
    ordered = suffixes.repartition("host", "block").sortWithinPartitions("host", "suffix", "page", "at").drop("block")
    shared = ordered.mapInPandas(shared_blocks, "page long, at int, depth int")
    return shared.groupBy("page").agg(F.collect_list(F.array("at", "depth")).alias("passages"))


def unrepeated_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of pages without a marked article, less what pages of their host share."""

    @F.pandas_udf("array<string>")
    def tokens(found: pd.Series) -> pd.Series:
        return pd.Series([[t for b, _ in blocks(page) for t in (*b.split(" "), "\n")] for page in found], dtype=object)

    streams = pages.select("page_id", "url", host_name().alias("host"), tokens("html").alias("tokens"))
    streams = stored(streams.withColumn("page", F.xxhash64("host", "tokens")), "page-tokens")
    # Pages of one host with equal text are one page.
    distinct = stored(
        streams.groupBy("page").agg(F.first("host").alias("host"), F.first("tokens").alias("tokens"), F.count(F.lit(1)).alias("n")), "distinct-pages"
    )
    grouped = distinct.join(near_copies(distinct), "page", "left").withColumn("original", F.coalesce("original", "page"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens") - RUN + 1, F.lit(1)))
    suffixes = grouped.select("host", "page", "original", "tokens", F.explode(starts).alias("at")).select(
        "page", "original", "at", F.xxhash64("host", F.slice("tokens", F.col("at"), RUN)).alias("suffix")
    )
    # Equal suffixes stand together; those of two distinct pages are shared.
    shared = suffixes.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), F.min("original").alias("a"), F.max("original").alias("b"))
    covered = lookup(suffixes, shared.where("a != b").select("suffix", "n"), "suffix", "n")
    covered = covered.groupBy("page").agg(F.collect_set("at").alias("shared"))

    @F.pandas_udf("string")
    def unique(streams: pd.Series, shared: pd.Series) -> pd.Series:
        texts = []
        for words, starts in zip(streams, shared, strict=True):
            repeated = {i for s in (starts if starts is not None else ()) for i in range(s - 1, s - 1 + RUN)}
            kept = " ".join("\n" if w == "\n" else w for i, w in enumerate(words) if w == "\n" or i not in repeated)
            texts.append("\n".join(b for line in kept.split("\n") if (b := line.strip())))
        return pd.Series(texts, dtype=object)

    texts = distinct.join(covered, "page", "left").select("page", "n", unique("tokens", "shared").alias("text"))
    return lookup(streams.select("page_id", "url", "page"), texts, "page", "n").select("page_id", "url", "text")


def near_copies(distinct: DataFrame) -> DataFrame:
    """(page, original) of pages of one host that share most of their text; original is the same for all of a group."""
    words = F.array_remove("tokens", "\n")
    places = F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1)))
    runs = F.array_distinct(F.transform(places, lambda i: F.xxhash64("host", F.slice("words", i, 3))))
    pages = distinct.withColumn("words", words).select("page", runs.alias("runs"))

    @F.pandas_udf("array<long>")
    def bands(runs: pd.Series) -> pd.Series:
        found = []
        for values in runs:
            hashes = np.asarray(values, dtype="int64").view("uint64")
            lowest = np.array([[(hashes * factor).min() for factor in pair] for pair in FACTORS])
            found.append((lowest[:, 0] * np.uint64(31) + lowest[:, 1] + np.arange(BANDS, dtype="uint64")).view("int64"))
        return pd.Series(found, dtype=object)

    banded = pages.select("page", F.explode(bands("runs")).alias("band"))
    first = banded.groupBy("band").agg(F.min("page").alias("root"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = stored(lookup(banded, first, "band", "n").where("page != root").select("page", "root").distinct(), "page-pairs")
    roots = pairs.groupBy("root").agg(F.count(F.lit(1)).alias("n")).join(pages.select(F.col("page").alias("root"), F.col("runs").alias("others")), "root")
    compared = lookup(pairs.join(pages, "page"), roots, "root", "n")
    alike = F.size(F.array_intersect("runs", "others")) >= COPY * F.size(F.array_union("runs", "others"))
    links = stored(compared.where(alike).select(F.col("page").alias("id"), "root"), "page-links")
    links = links.unionByName(links.select(F.col("root").alias("id"), "root")).distinct()
    return linked_components(links).select(F.col("id").alias("page"), F.col("component_id").alias("original"))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    Blocks are joined by a line break; text is empty where a page has none or
    html is NULL. Copies of one page have equal texts.
    """

    @F.pandas_udf("string")
    def article_text(found: pd.Series, passages: pd.Series) -> pd.Series:
        texts = [article_blocks(page, () if p is None else p) for page, p in zip(found, passages, strict=True)]
        return pd.Series([None if text is None else "\n".join(text) for text in texts], dtype=object)

    @F.pandas_udf("boolean")
    def unmarked(found: pd.Series) -> pd.Series:
        return pd.Series([article(page) is None for page in found], dtype=bool)

    passages = stored(repeated_passages(pages), "page-passages")
    rows = pages.select("page_id", "url", "html", copy_id().alias("page")).join(passages, "page", "left")
    marked = rows.select("page_id", "url", article_text("html", "passages").alias("text")).where("text IS NOT NULL")
    texts = marked.unionByName(unrepeated_text(pages.where(unmarked("html"))))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
