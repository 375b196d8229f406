import numpy as np
from pyspark.sql import functions as F

from perfscope.functions.quantiles import (
    QUANTILES,
    SKETCH_K,
    exact_quantiles,
    merge_sketches,
    quantile_sketch,
    rank_grid,
    sketch_quantiles,
)


def _expected(values):
    return [float(np.quantile(np.asarray(values, dtype=float), q, method="linear")) for q in QUANTILES]


def test_rank_grid_is_small_and_sorted():
    grid = rank_grid(SKETCH_K, QUANTILES)
    assert all(0 < r <= 1 for r in grid)
    assert len(grid) < 400


def test_sketch_is_exact_up_to_k(spark):
    # groups of every size 1..k+20, with repeated values and negative values
    rng = np.random.default_rng(1)
    sizes = list(range(1, 40)) + [100, 257, 511, SKETCH_K]
    rows = []
    for g, n in enumerate(sizes):
        vals = rng.integers(-50, 50, n) if g % 3 == 0 else rng.normal(0, 1, n)
        rows += [(g, float(v)) for v in vals]
    df = spark.createDataFrame(rows, "g int, v double")
    got = (df.groupBy("g").agg(quantile_sketch("v").alias("s"), exact_quantiles("v").alias("e"))
           .select("g", sketch_quantiles("s").alias("a"), "e").collect())
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for r in got:
        assert np.allclose(r.a, _expected(by_group[r.g]), rtol=1e-12, atol=1e-12), r.g
        assert np.allclose(r.a, r.e, rtol=1e-12, atol=1e-12)


def test_merged_sketches_stay_within_rank_band(spark):
    n = 50_000
    df = spark.range(0, n, 1, 16).select((F.col("id") % 10).alias("part"), F.rand(11).alias("v"))
    parts = df.groupBy("part").agg(quantile_sketch("v").alias("s"))
    merged = parts.agg(merge_sketches("s").alias("s")).select(sketch_quantiles("s").alias("a")).first().a
    values = np.sort(np.array([r.v for r in df.collect()]))
    for q, got in zip(QUANTILES, merged):
        lo = np.quantile(values, q - 0.01)
        hi = np.quantile(values, q + 0.01)
        assert lo <= got <= hi


def test_empty_group_gives_null(spark):
    df = spark.createDataFrame([(1, None)], "g int, v double")
    row = df.groupBy("g").agg(quantile_sketch("v").alias("s")).select(sketch_quantiles("s").alias("a")).first()
    assert row.a is None
