from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from perfscope.functions.quantiles import exact_quantiles
from perfscope.operators.group_quantiles import quantiles_by_group, with_exact_quantiles
from perfscope.operators.rollups import BASE_ROLLUP, MEASURES, rollup
from perfscope.plans.top import top_slow_scripts
from perfscope.sources.tables import read_table

START, END = "2026-05-01 09:00:00", "2026-05-01 12:00:00"


def test_groups_of_any_size_match_percentile(spark):
    """Made-up values: a hot group, ties, negatives, nulls and a null key."""
    rows = (spark.range(30_000).select(
        F.when(F.col("id") < 20_000, "hot").when(F.col("id") < 26_000, None).when(F.col("id") < 29_995, "ties")
        .otherwise("few").alias("g"),
        F.when(F.col("id") % 11 > 0, F.randn(5) * F.exp(F.randn(6) * 3)).alias("a"),
        (F.col("id") % 7).alias("b"), F.lit(None).cast("float").alias("c")))
    want = {r.g: r for r in rows.groupBy("g").agg(*[exact_quantiles(c).alias(c) for c in "abc"]).collect()}
    got = quantiles_by_group(rows.select(F.struct("g").alias("group"), "a", "b", "c"), ("a", "b", "c")).collect()
    assert len(got) == len(want) == 4
    for r in got:
        expected = want[r.group.g]
        assert np.allclose(r.a_exact, expected.a, rtol=1e-12) and np.allclose(r.b_exact, expected.b)
        assert r.c_exact is None and expected.c is None


def test_only_groups_above_the_limit_are_replaced(spark):
    rows = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 3.0), ("y", 5.0), (None, 7.0), (None, 7.0), (None, 9.0)],
                                 "k string, v double")
    summary = rows.groupBy("k").agg(F.array(F.lit(-1.0)).alias("q"))
    got = with_exact_quantiles(summary, rows, ["k"], {"v": "q"}, more_than=2, qs=(0.5,)).collect()
    assert {r.k: r.q for r in got} == {"x": [2.0], "y": [-1.0], None: [7.0]}


def test_rollup_quantiles_do_not_depend_on_the_sketch_size(spark, sf001):
    """Groups of more than 5,000 rows, far beyond what a sketch keeps."""
    requests = read_table(spark, sf001, "requests")
    many = requests.crossJoin(spark.range(40)).withColumn(
        "request_time", (F.col("request_time") * (1 + F.col("id") / 97)).cast("float"))
    spec = replace(BASE_ROLLUP, keys=("schema",), grain=None)
    want = {r.schema: r for r in rollup(many, replace(spec, method="exact")).collect()}
    assert max(r.request_count for r in want.values()) > 5000
    for k in (64, 512):
        for r in rollup(many, replace(spec, k=k)).collect():
            for m in MEASURES:
                assert np.allclose(r[f"{m}_quantiles"], want[r.schema][f"{m}_quantiles"], rtol=1e-9), (k, m)


def test_slow_scripts_with_many_requests_are_exact(spark, sf001):
    requests = read_table(spark, sf001, "requests")
    many = requests.crossJoin(spark.range(300)).withColumn(
        "request_time", (F.col("request_time") * (1 + F.col("id") / 997)).cast("float"))
    got = top_slow_scripts(many, START, END).collect()
    assert max(r.request_count for r in got) > 512
    inside = many.where((F.col("timestamp") >= START) & (F.col("timestamp") < F.expr(f"timestamp'{END}' + interval 5 seconds")))
    want = {r.script_name: r.q for r in inside.groupBy("script_name").agg(exact_quantiles("request_time").alias("q")).collect()}
    for r in got:
        assert np.allclose([r.request_time_90, r.request_time_95, r.request_time_99], want[r.script_name], rtol=1e-9)


def _shuffled_records(plan) -> list[int]:
    """Records that each exchange of an executed plan has written."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _shuffled_records(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return _shuffled_records(plan.plan())
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if name == "ShuffleExchangeExec" else []
    children = plan.children()
    return own + [n for i in range(children.size()) for n in _shuffled_records(children.apply(i))]


def test_values_far_from_the_quantiles_are_not_shuffled(spark):
    """Made-up values, all different: six measures of 50,000 rows in one group."""
    measures = tuple("abcdef")
    rows = spark.range(50_000).select(F.struct(F.lit("hot").alias("g")).alias("group"),
                                      *[(F.col("id") / (i + 3.0)).alias(m) for i, m in enumerate(measures)])
    found = quantiles_by_group(rows, measures)
    assert np.allclose(found.collect()[0].a_exact, [0.9 * 49_999 / 3, 0.95 * 49_999 / 3, 0.99 * 49_999 / 3])
    assert max(_shuffled_records(found._jdf.queryExecution().executedPlan())) <= 50_000
