"""Documents that contain benchmark passages, found with spaced seeds.

A seed is a fixed mask over 12 consecutive words that ignores some of them, so
a changed word leaves most seeds around it intact. Seeds of the benchmark are
joined with seeds at every position of every document. Hits that place a
passage alike are taken together: the aligned words are compared from the first
to the last of them and a little beyond, and the longest part of which at least
``similarity`` agrees is measured. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolstar.llm.tables import stored

# Word offsets that each mask reads.
MASKS = [(0, 1, 2, 4, 7, 8, 10, 11), (0, 2, 3, 5, 6, 9, 10, 11), (0, 1, 3, 4, 5, 8, 9, 11)]
SPAN = 12
# Words compared before the first and after the last hit.
REACH = 32
# Of longer passages, a part as long as this counts as much as a whole passage of its length.
PART = 44
# Benchmark words joined at once: a broadcast of some 20 MB.
BLOCK_WORDS = 200_000


def word_hashes(text: Column) -> Column:
    """Lower-case words (letters and digits) as 64-bit hashes; empty for NULL."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seeds(rows: DataFrame, words: str) -> DataFrame:
    """A row (mask, at, seed, and the columns of ``rows``) for each mask at each position."""
    shifted = [F.slice(words, i + 1, F.greatest(F.size(words) - (SPAN - 1), F.lit(0))).alias(f"w{i}") for i in range(SPAN)]
    windows = rows.select("*", F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))
    masked = F.array(*(F.xxhash64(F.lit(k), *(F.col(f"w.w{i}") for i in mask)) for k, mask in enumerate(MASKS)))
    return windows.select(*rows.columns, "at", F.explode(masked).alias("seed"))


def text_overlaps(docs: DataFrame, benchmark: DataFrame, similarity: float) -> DataFrame:
    """(text_key, item_id, similarity, matched_words, word_position) for each passage found in a distinct text.

    Texts are told apart by a digest, so neither ids nor copies matter.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).where(F.size("item") >= SPAN).distinct()
    total = items.agg(F.sum(F.size("item"))).first()[0] or 0
    blocks = total // BLOCK_WORDS + 1
    starts = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks)) == block)
        hits = seed_hits(docs, part)
        starts = hits if starts is None else starts.unionByName(hits)
    # Stored first: their size is then known, and only texts with hits go on.
    starts = stored(starts, "seed-hits")
    keys = stored(starts.select("text_key").distinct(), "texts-with-hits")
    texts = docs.select(F.md5("text").alias("text_key"), "text").join(keys, "text_key", "left_semi").dropDuplicates(["text_key"])
    found = starts.join(texts.select("text_key", word_hashes(F.col("text")).alias("words")), "text_key").join(items, "item_id")
    # A passage may begin before the document does.
    found = found.withColumn("first", F.greatest(F.col("first_at") - REACH, -F.col("start"), F.lit(0)))
    passage = F.slice("item", F.col("first") + 1, F.col("last_at") + SPAN + REACH - F.col("first"))
    aligned = F.slice("words", F.col("start") + F.col("first") + 1, F.size(passage))
    equal = F.zip_with(aligned, passage, lambda a, b: a.eqNullSafe(b))
    enough = similarity * F.least(F.size("item"), F.lit(PART))
    compared = found.select("text_key", "item_id", (F.col("start") + F.col("first")).alias("place"), enough.alias("enough"), equal.alias("equal"))
    scored = longest_part(compared, similarity).where("part.matched >= enough")
    return stored(scored.select(
        "text_key", "item_id", (F.col("part.matched") / (F.col("part.end") - F.col("part.begin"))).alias("similarity"),
        F.col("part.matched").alias("matched_words"), (F.col("place") + F.col("part.begin")).alias("word_position"),
    ), "overlaps")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, matched_words, word_position) for each passage found in a document.

    A passage is found when a part of it agrees in at least ``similarity`` of its
    words, and these are at least that share of the passage, or of 44 words if it
    is longer. Reported are the part's words and its place in the document.
    Passages under 12 words are too short to tell a leak from a common phrase.
    NULL texts match nothing; rows that share an id, NULL included, are
    reported as one document.
    """
    overlaps = text_overlaps(docs, benchmark, similarity)
    found = docs.select("doc_id", F.md5("text").alias("text_key")).join(overlaps, "text_key")
    best = F.max(F.struct("similarity", "matched_words", "word_position"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def longest_part(rows: DataFrame, similarity: float) -> DataFrame:
    """``rows`` with ``part`` (matched, begin, end): where most of the array ``equal`` is true, at least ``similarity`` of it."""
    unequal = F.filter(F.transform("equal", lambda same, i: F.when(~same, i)), lambda i: i.isNotNull())
    rows = rows.withColumn("edges", F.concat(F.array(F.lit(-1)), unequal, F.array(F.size("equal"))))
    # Runs of equal words lie between neighbouring edges, each with as many unequal words before it as edges less one.
    runs = F.filter(
        F.transform("edges", lambda edge, i: F.struct((edge + 1).alias("begin"), F.get("edges", i + 1).alias("end"), i.alias("unequal"))),
        lambda run: run["end"] > run["begin"],
    )

    def bound(run: Column, side: str) -> Column:
        # A part has enough equal words when the level at its end is no lower than at its begin.
        level = F.round((1 - similarity) * run[side] - run["unequal"], 6)
        return F.struct(level.alias("level"), F.lit(side == "end").alias("is_end"), run[side].alias("at"), run["unequal"].alias("unequal"))

    bounds = F.array_sort(F.flatten(F.transform(runs, lambda run: F.array(bound(run, "begin"), bound(run, "end")))))
    unset = F.lit(2**31 - 1)
    none = F.struct(unset.alias("begin"), F.lit(0).alias("unequal"), F.struct(F.lit(0).alias("matched"), F.lit(0).alias("begin"), F.lit(0).alias("end")).alias("part"))

    def step(state: Column, bound: Column) -> Column:
        # The earliest begin of those at this level or below makes the longest part.
        earlier = ~bound["is_end"] & (bound["at"] < state["begin"])
        matched = bound["at"] - state["begin"] - bound["unequal"] + state["unequal"]
        longer = bound["is_end"] & (bound["at"] > state["begin"]) & (matched > state["part"]["matched"])
        part = F.struct(matched.alias("matched"), state["begin"].alias("begin"), bound["at"].alias("end"))
        return F.struct(
            F.when(earlier, bound["at"]).otherwise(state["begin"]).alias("begin"),
            F.when(earlier, bound["unequal"]).otherwise(state["unequal"]).alias("unequal"),
            F.when(longer, part).otherwise(state["part"]).alias("part"),
        )

    return rows.withColumn("part", F.aggregate(bounds, none, step, lambda state: state["part"])).drop("edges")


def seed_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(text_key, item_id, start, first_at, last_at): where passages would begin in texts, and the first
    and last passage word at which a seed says so."""
    known = seeds(items, "item").select("seed", "item_id", F.col("at").alias("item_at"))
    texts = docs.select(F.md5("text").alias("text_key"), word_hashes(F.col("text")).alias("words"))
    hits = seeds(texts, "words").select("text_key", "seed", "at").join(F.broadcast(known), "seed")
    return hits.groupBy("text_key", "item_id", (F.col("at") - F.col("item_at")).alias("start")).agg(
        F.min("item_at").alias("first_at"), F.max("item_at").alias("last_at")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark passage, whatever their ids."""
    leaked = text_overlaps(docs, benchmark, similarity).select("text_key").distinct()
    return docs.join(leaked, F.md5(docs["text"]) == leaked["text_key"], "left_anti").select(*docs.columns)
