"""Secrets in text: definite forms, and random-looking tokens under false-discovery control.

Assigned passwords and tokens, access keys and long hexadecimal strings are
always reported. Any other long token is put through a battery of
tests against the hypothesis that it is ordinary writing: chi-squared
uniformity over the alphabet of its inferred encoding, runs of character
classes and serial correlation of neighbouring characters. The combined
p-values of all tokens in the corpus are controlled by Benjamini-Hochberg
within length classes, as longer tokens carry more evidence. Everything runs
as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex"]
ASSIGN = r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# A quicker pattern that every reported match of another also contains.
HINTS = {ASSIGN: r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}"""}
# Characters of each encoding in order, and the chance that two characters of ordinary writing in it are equal.
ENCODINGS = {
    "^[0-9A-Fa-f]+$": ("0123456789abcdef", 0.10),
    "^([0-9a-z]+|[0-9A-Z]+)$": ("0123456789abcdefghijklmnopqrstuvwxyz", 0.065),
    "": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=", 0.065),
}
MARK, OTHER = "\x01", "\x02"
# How often ordinary writing changes between letters in one case, digits and signs, and how its neighbours correlate.
CHANGES, CORRELATION = 0.15, 0.3
BINS_PER_UNIT = 20


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as array<struct<start,end,token>>, positions in code points."""
    # Surround matches with a mark that no pattern reads, and add up the lengths of what lies between.
    marked = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), MARK, OTHER), F.lit(pattern), F.lit(f"{MARK}$0{MARK}"))
    pieces = F.split(marked, MARK, -1)
    empty = F.array().cast("array<struct<start:int,end:int,token:string>>")
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), empty.alias("found"))

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        span = F.struct(state["at"].alias("start"), end.alias("end"), piece.alias("token"))
        found = F.when(state["inside"], F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), found.alias("found"))

    # Most texts hold no match: a plain search is cheaper than cutting them up.
    return F.when(text.rlike(HINTS.get(pattern, pattern)), F.aggregate(pieces, start, step, lambda s: s["found"])).otherwise(empty)


def normal_below(z: Column) -> Column:
    """Close to the standard normal distribution function, falling to zero in the lower tail."""
    return 1 / (1 + F.exp(-(0.07056 * z * z * z + 1.5976 * z)))


def evenness(token: Column, n: Column, alphabet: str, repeats: float) -> Column:
    """Sum of the chi-squared and the serial-correlation score, each standard normal for ordinary writing."""
    size = len(alphabet)
    read = F.lower(token) if size < 64 else token
    symbols = F.filter(F.split(read, ""), lambda c: c != "")
    squares = F.aggregate(
        F.array_distinct(symbols), F.lit(0.0),
        lambda total, c: total + F.pow((F.length(read) - F.length(F.replace(read, c))).cast("double"), F.lit(2.0)),
    )
    shift = n * max(size * repeats - 1, 0.0)
    uniform = (squares * size / n - n - (size - 1 + shift)) / F.sqrt(2 * (size - 1 + 2 * shift))
    places = F.transform(symbols, lambda c: (F.position(c, F.lit(alphabet)) / size - 0.5))
    neighbours = F.zip_with(
        F.slice(places, 2, F.greatest(F.size(places) - 1, F.lit(0))), places, lambda a, b: F.coalesce(a * b, F.lit(0.0))
    )
    serial = (12 * F.aggregate(neighbours, F.lit(0.0), lambda a, b: a + b) / n - CORRELATION) * F.sqrt(n)
    return uniform + serial


def writing_score(token: Column) -> Column:
    """Standard normal for ordinary writing; the lower, the more random the token looks."""
    n = F.length(token).cast("double")
    branches = F
    for shape, (alphabet, repeats) in ENCODINGS.items():
        branches = branches.when(token.rlike(shape), evenness(token, n, alphabet, repeats))
    kinds = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[0-9]", "0"), "[a-z]", "a"), "[A-Z]", "A"), "+/_=-", "-----")
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
    changes = (CHANGES * (n - 1) - runs) / F.sqrt(CHANGES * (1 - CHANGES) * (n - 1))
    return (branches + changes) / F.lit(3.0**0.5)


def length_class(token: Column) -> Column:
    return F.least(F.floor(F.log2(F.length(token) / 20.0)), F.lit(6)).cast("int")


def score_limits(tokens: DataFrame, false_share: float) -> dict[int, float]:
    """The highest score that still counts as random in each length class (Benjamini-Hochberg)."""
    bins = tokens.select(length_class(F.col("token")).alias("length"), F.floor(writing_score(F.col("token")) * BINS_PER_UNIT).alias("bin"))
    # Scores beyond 12 either way decide nothing more: at most 7 * 480 rows remain.
    bins = bins.withColumn("bin", F.greatest(F.least("bin", F.lit(12 * BINS_PER_UNIT)), F.lit(-12 * BINS_PER_UNIT)))
    counts = bins.groupBy("length", "bin").agg(F.count(F.lit(1)).alias("n"))
    upward = Window.partitionBy("length").orderBy("bin")
    ranked = counts.select(
        "length", "bin", F.sum("n").over(upward).alias("rank"), F.sum("n").over(Window.partitionBy("length")).alias("all")
    )
    limit = (F.col("bin") + 1) / BINS_PER_UNIT
    passed = ranked.where(normal_below(limit) * F.col("all") <= false_share * F.col("rank"))
    return {length: top for length, top in passed.groupBy("length").agg(F.max(limit)).collect()}


def ordered(spans: Column, order: int, kind: str) -> Column:
    """Spans as structs that sort by start, then in the order of kinds."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")
    ))


def find_secrets(docs: DataFrame, false_share: float = 0.001) -> DataFrame:
    """``docs`` as (doc_id, spans): kind, start and exclusive end in code points.

    At most ``false_share`` of the added ``random`` spans are expected to be
    ordinary writing. NULL and empty texts have no spans; repeated rows are
    reported each.
    """
    text = F.col("text")
    limits = score_limits(docs.select(F.explode(matches(text, TOKEN)["token"]).alias("token")), false_share)
    long_enough = F.filter(matches(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["token"], ASSIGN, 1)) >= 8)
    found = docs.select(
        "doc_id", long_enough.alias("assign"), matches(text, ACCESS).alias("access"), matches(text, HEX).alias("hex"),
        matches(text, TOKEN).alias("tokens"),
    )

    def within_limit(span: Column) -> Column:
        token, passes = span["token"], F.lit(False)
        for length, top in limits.items():
            passes = passes | ((length_class(token) == length) & (writing_score(token) < top))
        return passes

    def new(span: Column) -> Column:
        return ~F.exists(F.concat("assign", "access", "hex"), lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))

    random = F.filter(F.filter("tokens", new), within_limit)
    named = [ordered(F.col(k), i, k) for i, k in enumerate(KINDS)] + [ordered(random, len(KINDS), "random")]
    in_order = F.transform(F.array_sort(F.concat(*named)), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return found.select("doc_id", in_order.alias("spans"))


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each definite kind counted, a digest of them, and all spans as text."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    definite = F.filter("spans", lambda s: s["kind"].isin(KINDS))
    counts = [F.size(F.array_remove("spans.kind", k)) for k in KINDS]
    counts = [(F.size("spans") - n).cast("long").alias(f"n_{k}") for k, n in zip(KINDS, counts, strict=True)]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(joined(definite), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
