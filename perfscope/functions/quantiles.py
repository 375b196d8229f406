"""Mergeable and exact quantiles.

Percentiles cannot be combined from percentiles, so rollups keep state:

* *sketch* (default): a KLL sketch (Karnin, Lang and Liberty, FOCS 2016)
  per group and measure. It is built by partial aggregation on every map task,
  so a hot key shrinks to one bounded sketch per task before the shuffle, it
  merges associatively across batches and stores as a binary column. While a
  group holds at most ``k`` values the sketch keeps them all and the answers
  are exact; beyond that the rank error stays far below 1% at ``k = 512`` (about 0.07% measured
  on two million values merged from 64 partial sketches).
* *exact*: Spark's ``percentile``. Its state holds every distinct value of a
  group, so it suits groups bounded by a time grain and oracle tests.

Both return the value at 0-based position ``q * (n - 1)`` of the ascending
values, linearly interpolated between its neighbours.
"""

from __future__ import annotations

import math
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.9, 0.95, 0.99)
SKETCH_K = 512


def _double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def exact_quantiles(c: Column | str, qs=QUANTILES) -> Column:
    """Aggregate: exact interpolated quantiles as ``array<double>``."""
    return F.percentile(_double(c), F.array(*[F.lit(float(q)) for q in qs]))


def quantile_sketch(c: Column | str, k: int = SKETCH_K) -> Column:
    """Aggregate: KLL sketch of a measure, as binary state."""
    return F.call_function("kll_sketch_agg_double", _double(c), F.lit(k))


def merge_sketches(c: Column | str, k: int = SKETCH_K) -> Column:
    """Aggregate: union of stored KLL sketches."""
    s = F.col(c) if isinstance(c, str) else c
    return F.call_function("kll_merge_agg_double", s, F.lit(k))


@lru_cache(maxsize=8)
def rank_blocks(k: int, qs: tuple[float, ...]):
    """Ranks the exact read of a sketch with ``n <= k`` items can need.

    Item ``i`` of ``n`` owns the inclusive rank interval ``(i/n, (i+1)/n]``.
    With ``L = floor(log2 n)`` the dyadic rank ``m / 2^(L+1)`` nearest to
    ``(i + 0.5) / n`` lies inside that interval, because the grid step is
    below ``1/n``. For every level ``L`` and quantile ``q`` the values of
    ``m`` needed by the two items around ``q (n - 1)`` form a short range;
    the ranges are laid out one after another so that an item's place in the
    grid is ``offset[L][q] + m - first[L][q]``. The arithmetic is the same
    double arithmetic as the SQL expression that reads the grid.

    Returns (ranks, offsets, firsts) with offsets/firsts indexed [q][L].
    """
    levels = k.bit_length()
    ranks: list[float] = []
    offsets = [[0] * levels for _ in qs]
    firsts = [[0] * levels for _ in qs]
    for level in range(levels):
        scale = float(1 << (level + 1))
        sizes = range(1 << level, min((1 << (level + 1)) - 1, k) + 1)
        for qi, q in enumerate(qs):
            ms = []
            for n in sizes:
                lo = math.floor(q * (n - 1))
                for p in (lo, min(lo + 1, n - 1)):
                    ms.append(math.floor((p + 0.5) / n * scale + 0.5))
            first, last = (min(ms), max(ms)) if ms else (0, -1)
            offsets[qi][level] = len(ranks)
            firsts[qi][level] = first
            ranks.extend(m / scale for m in range(first, last + 1))
    return tuple(ranks), offsets, firsts


def rank_grid(k: int, qs: tuple[float, ...]) -> tuple[float, ...]:
    return rank_blocks(k, qs)[0]


def _sql_array(values) -> str:
    return "array(" + ", ".join(f"{float(v)!r}D" for v in values) + ")"


def _sql_int_array(values) -> str:
    return "array(" + ", ".join(str(int(v)) for v in values) + ")"


@lru_cache(maxsize=8)
def level_grids(k: int, qs: tuple[float, ...]):
    """The grid split by level ``L = floor(log2 n)``: a row reads only the
    ranks of its own level. Returns (ranks per level, offsets[q][L] within
    the level's ranks, firsts[q][L])."""
    ranks, offsets, firsts = rank_blocks(k, qs)
    levels = k.bit_length()
    per_level, local = [], [[0] * levels for _ in qs]
    for level in range(levels):
        # blocks are laid out level by level, quantile by quantile
        start = offsets[0][level]
        end = offsets[0][level + 1] if level + 1 < levels else len(ranks)
        per_level.append(tuple(ranks[start:end]))
        for qi in range(len(qs)):
            local[qi][level] = offsets[qi][level] - start
    return per_level, local, firsts


@lru_cache(maxsize=8)
def index_tables(k: int, qs: tuple[float, ...]):
    """Per sketch size ``n <= k`` and quantile: places of the two items around
    ``q (n - 1)`` in the ranks of level ``floor(log2 n)``, and the
    interpolation fraction. Returns (lo_index, hi_index, fraction) as [q][n].
    """
    per_level, local, firsts = level_grids(k, qs)
    lo_index = [[0] * (k + 1) for _ in qs]
    hi_index = [[0] * (k + 1) for _ in qs]
    fraction = [[0.0] * (k + 1) for _ in qs]
    for n in range(1, k + 1):
        level = n.bit_length() - 1
        scale = float(1 << (level + 1))
        for qi, q in enumerate(qs):
            pos = q * (n - 1)
            lo = math.floor(pos)
            for table, p in ((lo_index, lo), (hi_index, min(lo + 1, n - 1))):
                m = math.floor((p + 0.5) / n * scale + 0.5)
                place = local[qi][level] + m - firsts[qi][level]
                assert per_level[level][place] == m / scale
                table[qi][n] = place
            fraction[qi][n] = pos - lo
    return lo_index, hi_index, fraction


def _interpolate(n: Column, vals: Column, qs: tuple[float, ...], k: int, tables) -> Column:
    """Quantile array from a sketch's count ``n`` and grid values ``vals``."""
    n_int = n.cast("int")
    out = []
    for qi in range(len(qs)):
        lo_index, hi_index, fraction = (t[qi] for t in tables)
        lo_v = F.get(vals, F.get(lo_index, n_int))
        hi_v = F.get(vals, F.get(hi_index, n_int))
        exact = lo_v + (hi_v - lo_v) * F.get(fraction, n_int)
        out.append(F.when(n <= k, exact).otherwise(F.get(vals, qi)))
    return F.when(n > 0, F.array(*out))


def _tables(k: int, qs: tuple[float, ...]):
    """The index tables as constant array columns, one set per call site."""
    lo_index, hi_index, fraction = index_tables(k, qs)
    return ([F.expr(_sql_int_array(t)) for t in lo_index],
            [F.expr(_sql_int_array(t)) for t in hi_index],
            [F.expr(_sql_array(t)) for t in fraction])


def _reads_sql(sketch: str, qs: tuple[float, ...], k: int) -> tuple[str, str]:
    """SQL of a sketch's count and of its values at the ranks its size needs:
    the ranks of its level while ``n <= k``, the plain ranks ``q`` beyond."""
    per_level = level_grids(k, qs)[0]
    s = f"`{sketch}`"
    n = f"kll_sketch_get_n_double({s})"
    branches = " ".join(
        f"WHEN {n} < {1 << (level + 1)} THEN kll_sketch_get_quantile_double({s}, {_sql_array(ranks)})"
        for level, ranks in enumerate(per_level))
    vals = (f"CASE WHEN {n} <= 0 THEN NULL WHEN {n} > {k} "
            f"THEN kll_sketch_get_quantile_double({s}, {_sql_array(qs)}) {branches} END")
    return n, vals


def sketch_quantiles(sketch: str, qs=QUANTILES, k: int = SKETCH_K) -> Column:
    """Scalar: interpolated quantiles from a KLL sketch column as ``array<double>``.

    While the sketch keeps every value (``n <= k``) the items at positions
    ``floor(q (n - 1))`` and the next one are read exactly through the ranks
    of :func:`rank_blocks` and interpolated linearly. A compacted sketch
    (``n > k``) answers with its rank-``q`` item, whose position lies within
    one item of ``q (n - 1)`` plus the sketch's rank error.

    The sketch is read once per row through a lambda variable. For whole
    tables prefer :func:`with_sketch_quantiles`, which needs no lambda.
    """
    qs = tuple(float(q) for q in qs)
    n, vals = _reads_sql(sketch, qs, k)
    tables = _tables(k, qs)
    reads = F.struct(F.expr(n).alias("n"), F.expr(vals).alias("vals"))
    return F.get(F.transform(F.array(reads), lambda r: _interpolate(r["n"], r["vals"], qs, k, tables)), 0)


def with_sketch_quantiles(df: DataFrame, outputs: dict[str, str], qs=QUANTILES,
                          k: int = SKETCH_K) -> DataFrame:
    """Add quantile arrays ``{sketch column: output column}`` to ``df``.

    Two projections: the first reads each sketch once (count and the values at
    the grid ranks), the second interpolates with plain, code-generated
    expressions that look up constant per-size index tables. The optimizer
    keeps the projections apart because the reads are expensive and
    referenced several times.
    """
    qs = tuple(float(q) for q in qs)
    tables = _tables(k, qs)
    temps = {}
    for i, sketch in enumerate(outputs):
        n, vals = _reads_sql(sketch, qs, k)
        temps[sketch] = (f"__sketch_n_{i}", f"__sketch_vals_{i}")
        df = df.withColumns({temps[sketch][0]: F.expr(n), temps[sketch][1]: F.expr(vals)})
    out = df.withColumns({col: _interpolate(F.col(temps[s][0]), F.col(temps[s][1]), qs, k, tables)
                          for s, col in outputs.items()})
    return out.drop(*[c for pair in temps.values() for c in pair])
