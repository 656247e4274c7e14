"""Small tables join the same way whether or not their size allows a broadcast."""

import random

from pyspark.sql import functions as F

from spendlens.functions.columns import event_time, restricted_match, with_json
from spendlens.functions.names import mark_restricted
from spendlens.functions.tables import attach_small, join_small, keep_matching
from spendlens.policy import Policy
from tests.conftest import bag


def frames(spark):
    big = spark.range(2000).select(
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise((F.col("id") % 300).cast("string")).alias("k"),
        F.col("id"),
    )
    small = spark.range(300).select(F.col("id").cast("string").alias("k"), (F.col("id") * 1.5).alias("v"))
    small = small.unionByName(spark.createDataFrame([(None, -1.0)], "k string, v double"))
    return big, small


def test_attach_small_matches_null_keys(spark):
    big, small = frames(spark)
    rows = attach_small(big, small, "k", ["v"]).collect()
    assert len(rows) == 2000 and all(r.v == (-1.0 if r.k is None else 1.5 * int(r.k)) for r in rows)


def test_join_small_is_the_same_beyond_the_size_limit(spark):
    big, small = frames(spark)
    few = small.where(F.col("k").cast("int") < 120)
    assert bag(join_small(big, few, "k", "inner").collect()) == bag(join_small(big, few, "k", "inner", max_rows=10).collect())
    kept = keep_matching(big, few, "k")
    assert kept.count() == big.where(F.col("k").cast("int") < 120).count()


def test_pattern_lists_match_alike_at_any_length(spark):
    # Vendor names and patterns are made up for the test.
    names = ["orrin shell partners", "ORRIN  SHELL", "x shell co 000007 y", "Clean Vendor", None, "Shell Co 99999"]
    df = spark.createDataFrame([(n,) for n in names], "vendor_name string")
    for n in (0, 3, 200_000):
        for more in ([], ["Orrin Shell"], [""]):
            patterns = [f"Shell Co {i:06d}" for i in range(n)] + more
            hits = [r.hit for r in df.select(restricted_match(F.col("vendor_name"), patterns).alias("hit")).collect()]
            assert hits == [any(p.lower() in (name or "").lower() for p in patterns) for name in names]


def test_long_pattern_lists_match_through_their_pieces(spark):
    # Vendor names and patterns are made up for the test.
    rng = random.Random(6)
    names = ["".join(rng.choice("abcé ") for _ in range(rng.randrange(12))) for _ in range(400)] + [None, "", "ab", "Orrin SHELL 𝄞x", "İz"]
    lists = [["".join(rng.choice("ABcé ") for _ in range(rng.randrange(1, 7))) for _ in range(300)], ["", None], ["𝄞X", "orrin"], ["zzz"], [None]]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "vendor_name string, i int")
    for patterns in lists:
        table = spark.createDataFrame([(p,) for p in patterns], "vendor_pattern string")
        few, many = Policy().with_tables(restricted=table), Policy().with_tables(restricted=table, max_entries=0)
        assert few.restricted_table is None and many.restricted_table is not None and many.restricted_vendors == ()
        short, long = ({(r.i, r.hit) for r in mark_restricted(df, "vendor_name", policy, "hit").collect()} for policy in (few, many))
        assert short == long and len(long) == len(names)
    marked = mark_restricted(df, "vendor_name", many, "hit")
    assert "CartesianProduct" not in marked._jdf.queryExecution().toString()


def test_budget_tables(spark):
    budgets = spark.createDataFrame([("Sales", 10.0)], "department string, monthly_limit double")
    assert Policy().with_tables(budgets=budgets).department_monthly_budget_limits == (("Sales", 10.0),)


def test_times_and_json_allow_nothing_around_them(spark):
    times = ["2025-11-05 03:07:09", "2025-11-5 3:7:9", "2025-11-05 03:07:09\n", "2025-11-05 03:07:60", "2025-11-05 24:00:00", "N/A", None]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(event_time("t").alias("t")).collect()
    assert [r.t is not None for r in rows] == [True, True] + [False] * 5
    bad = ['{"a": 1} trailing', '{"a": 1}{"a": 2}', '{"a": 1}] then {"b": 1}', '{"a": 1}, 2', '{"c":1},"#end"] trailing', '{"a": ', "", None]
    texts = spark.createDataFrame([(t,) for t in ['{"a": 1}', ' {"a": 1} ', *bad]], "t string")
    parsed = with_json(texts, F.col("t"), "doc")
    assert [r.ok for r in parsed.select(F.col("doc").isNotNull().alias("ok")).collect()] == [True, True] + [False] * len(bad)
    # however many fields are read, the text is parsed once
    fields = parsed.select(*[F.try_variant_get("doc", f"$.{c}", "string").alias(c) for c in "abc"])
    assert fields._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
