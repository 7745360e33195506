"""Near-duplicate documents by SimHash fingerprints within a few bits.

Every distinct fingerprint is compared once, however many documents share it.
Candidates come from the generalised pigeonhole principle: the 64 bits are
cut into parts, correlated bits together, and the parts get thresholds that
add up to ``distance - parts + 1``; two fingerprints within ``distance`` bits
then agree within the threshold in at least one part. Number of parts and
thresholds are those with the least expected work, found by dynamic
programming over the bit statistics of all fingerprints. Every candidate pair
is verified on the full 64 bits, and each block of candidates reports only
who belongs together, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolstar.llm.tables import compare_blocks, linked_components, lookup, smallest_linked, stored

SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65536):
        block = hashes[start : start + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``docs`` as (doc_id, fp)."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", hashed(text).alias("fp"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how often each two bits are both set."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            bits = unpack(batch["fp"].to_numpy("int64")).astype(np.float32)
            both += bits.T @ bits
            rows += len(bits)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), rows).astype("int64")})

    cells = prints.select("fp").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros(BITS * BITS + 1)
    for cell, n in cells.collect():  # 4,097 rows whatever the input
        counts[cell] = n
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def unpack(prints: np.ndarray) -> np.ndarray:
    """(rows, 64) bits, lowest bit first."""
    return (prints.astype("int64")[:, None] >> np.arange(BITS)) & 1


def correlated_parts(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of near-equal width, correlated bits together."""
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts, 0, -1):
        group = [left.pop(0)]
        while len(group) < round((len(left) + len(group)) / k) and left:
            nearest = max(left, key=lambda bit: correlation[bit, group].mean())
            left.remove(nearest)
            group.append(nearest)
        groups.append(group)
    return groups


def plan_parts(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each part, with the least expected probes and candidates."""
    share = np.diag(both) / max(rows, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for parts in range(2, distance + 2):
        spare = distance - parts + 1
        # states[s]: least cost of the parts so far when they use s of the spare distance.
        states: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for bits in correlated_parts(rows, both, parts):
            within = np.zeros(distance + 2)
            within[0] = 1.0
            for bit in bits:
                within[1:] = within[1:] * (1 - differ[bit]) + within[:-1] * differ[bit]
                within[0] *= 1 - differ[bit]
            grown: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in states.items():
                for t in range(spare - used + 1):
                    probes = sum(len(list(combinations(bits, k))) for k in range(t + 1))
                    # A shuffled probe costs about as much as comparing 50 pairs.
                    total = cost + rows * rows / 2 * within[: t + 1].sum() + 50.0 * rows * probes
                    if used + t not in grown or total < grown[used + t][0]:
                        grown[used + t] = (total, [*chosen, (bits, t)])
            states = grown
        cost, chosen = states[spare]
        if best is None or cost < best[0]:
            best = (cost, chosen)
    return best[1] if best else [(list(range(BITS)), distance)]


def signed(value: int) -> int:
    """An unsigned 64-bit value as Spark's signed long."""
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def flipped(flips: Column, own: Column, number: int) -> Column:
    """The keys of a part after each of ``flips``."""
    return F.transform(flips, lambda c: F.struct(F.lit(number).alias("part"), own.bitwiseXOR(c["flip"]).alias("key")))


def near_prints(prints: DataFrame, distance: int) -> DataFrame:
    """(id, root): which fingerprints of ``prints`` (id, fp), all distinct, belong together."""
    parts = plan_parts(*bit_statistics(prints), distance)
    probes = []
    for number, (bits, threshold) in enumerate(parts):
        mask = signed(sum(1 << b for b in bits))
        own = F.col("fp").bitwiseAND(F.lit(mask))
        probes.append(F.array(F.struct(F.lit(number).alias("part"), own.alias("key"))))
        for k in range(1, threshold + 1):
            flips = F.array(*(F.struct(
                F.lit(signed(sum(1 << b for b in c))).alias("flip"),
                F.lit(signed(1 << min(c))).alias("low"),
            ) for c in combinations(bits, k)))
            # Of two prints that differ by a flip, the one with the lowest bit unset goes to the other.
            ready = F.filter(flips, lambda c: F.col("fp").bitwiseAND(c["low"]) == 0)
            probes.append(flipped(ready, own, number))
    probed = prints.select("id", "fp", F.explode(F.concat(*probes)).alias("p")).select("id", "fp", "p.part", "p.key")

    def verify(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("id")
        fp, ids = tile["fp"].to_numpy("int64"), tile["id"].to_numpy("int64")
        near = np.bitwise_count((fp[:, None] ^ fp[None, :]).view(np.uint64)) <= distance
        root = smallest_linked(near, ids)
        joined = near.sum(axis=1) > 1
        return pd.DataFrame({"id": ids[joined], "root": root[joined]})

    return compare_blocks(probed, ["part", "key"], "fp", verify, "id long, root long").distinct()


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Two documents are linked when their fingerprints differ in at most
    ``distance`` bits; component_id is the smallest doc_id that links reach.
    NULL and empty texts have fingerprint zero and link like any other, so do
    repeated rows; a row without doc_id keeps its fingerprint's component.
    """
    prints = stored(with_fingerprint(docs, shingle), "fingerprints")
    groups = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n")), "distinct")
    components = linked_components(near_prints(groups.where("id IS NOT NULL").select("id", "fp"), distance))
    labelled = groups.join(components, "id", "left").select("fp", "n", F.coalesce("component_id", "id").alias("component_id"))
    return lookup(prints, labelled, "fp", "n").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one with the smallest doc_id.

    Of rows that repeat a doc_id one stays at most. Of rows without a doc_id
    one stays per fingerprint, if no row with an id has the same.
    """
    groups = stored(simhash_groups(docs.select("doc_id", "text"), shingle, distance), "copies")
    named = groups.where("doc_id IS NOT NULL")
    copies = named.where("doc_id != component_id").select("doc_id").distinct()
    repeated = named.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.where("doc_id IS NOT NULL").join(copies.union(repeated), "doc_id", "left_anti")
    again = docs.join(repeated.join(copies, "doc_id", "left_anti"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    # Rows without an id carry a fingerprint of their own as one.
    nameless = docs.where("doc_id IS NULL").drop("doc_id")
    prints = with_fingerprint(nameless.select("text", F.struct(*nameless.columns).alias("doc_id")), shingle)
    taken = named.select(F.conv("fingerprint", 16, -10).cast("long").alias("fp"))
    nameless = prints.join(taken, "fp", "left_anti").dropDuplicates(["fp"]).select("doc_id.*")
    kinds = dict(docs.dtypes)
    kept = [frame.select(*docs.columns) for frame in (once, again, nameless.withColumn("doc_id", F.lit(None).cast(kinds["doc_id"])))]
    return kept[0].union(kept[1]).union(kept[2])
