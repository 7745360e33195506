import collections

from pyspark.sql import functions as F

from schoolstar.operators.aggregates import mean_of, merged_measures, reduce_fact
from schoolstar.operators.lookups import maybe_broadcast
from schoolstar.operators.partitioning import spread_narrow_input
from schoolstar.operators.ranking import competition_rank


def test_competition_rank_matches_brute_force(spark):
    # Ties, NULL values, NULL groups and one hot group holding a third of the rows.
    rows = [("a", 5.0), ("a", 7.0), ("a", 7.0), ("a", None), ("a", 1.0), ("b", None), ("b", None),
            (None, 3.0), (None, 3.0), (None, 9.0)] + [("hot", float(i % 4)) for i in range(6)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted((r.g or "", r.v if r.v is not None else -1.0, r.rk) for r in competition_rank(df, ["g"], "v", "rk").collect())
    expected = []
    for g, v in rows:
        same = [w for h, w in rows if h == g]
        higher = sum(1 for w in same if w is not None and (v is None or w > v))
        expected.append((g or "", v if v is not None else -1.0, 1 + higher))
    assert got == sorted(expected)


def test_partial_measures_merge_to_the_exact_mean(spark):
    rows = [(k % 3, k % 5, (k * 7) % 101 if k % 4 else None) for k in range(200)]
    fact = spark.createDataFrame(rows, "a int, b int, grade int")
    reduced = reduce_fact(fact, ["a", "b"])
    merged = reduced.groupBy("a").agg(*merged_measures()).select("a", mean_of().alias("m"), "n_rows")
    direct = fact.groupBy("a").agg(F.avg("grade").alias("m"), F.count(F.lit(1)).alias("n_rows"))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, direct.collect()))


def test_spread_keeps_every_row(spark):
    df = spark.createDataFrame([(i % 3, "x") for i in range(1000)], "k int, v string").coalesce(1)
    spread = spread_narrow_input(df)
    assert spread.rdd.getNumPartitions() >= df.rdd.getNumPartitions()
    assert collections.Counter(map(tuple, spread.collect())) == collections.Counter(map(tuple, df.collect()))


def test_competition_rank_top_keeps_boundary_ties(spark):
    rows = [("a", 9.0), ("a", 8.0), ("a", 8.0), ("a", 8.0), ("a", 7.0), ("b", 5.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted(((r.g, r.v, r.rk) for r in competition_rank(df, ["g"], "v", "rk", top=3).collect()), key=repr)
    # Three rows tie at rank 2, so 7.0 (rank 5) is left out; a NULL value ranks after the values.
    expected = [("a", 8.0, 2), ("a", 8.0, 2), ("a", 8.0, 2), ("a", 9.0, 1), ("b", 5.0, 1), ("b", None, 2)]
    assert got == sorted(expected, key=repr)


def test_broadcasts_are_bounded_in_bytes(spark):
    narrow = spark.range(10).select(F.col("id").alias("k"))
    wide = narrow.select("k", *(F.lit("x").alias(f"c{i}") for i in range(50)))

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(maybe_broadcast(narrow, 1_000_000)) and not hinted(maybe_broadcast(wide, 1_000_000))


def test_best_of_a_group_are_cut_before_rows_move_and_read_once(spark):
    df = spark.range(100).selectExpr("id % 3 AS g", "id AS v")
    plan = competition_rank(df, ["g"], "v", "rk", top=3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Join" not in plan and plan.count("Range (") == 1
