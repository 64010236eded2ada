"""Population statistics joined back to per-entity rows.

A population scalar (mean, standard deviation, percentile) is one
aggregate row. It is joined to the entity rows by a cross join with a
one-row side, which Spark executes as a broadcast nested-loop join: the
broadcast is one row whatever the data size, and no unpartitioned window
(which would pull every row into one task) is ever used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUND_DIGITS = 6


def with_population_zscores(df: DataFrame, signals: Mapping[str, Column],
                            clip: float | None = 3.0) -> DataFrame:
    """Add ``z`` columns: (x - mean) / sample std over all rows of ``df``.

    ``signals`` maps output name to the signal expression. A standard
    deviation of zero (or undefined, for one row) gives 0. Values are
    clipped to [-clip, clip] when ``clip`` is given.
    """
    raw = {name: f"__x_{i}" for i, name in enumerate(signals)}
    base = df.select("*", *[expr.alias(raw[name]) for name, expr in signals.items()])
    stats = base.agg(*[agg for name in signals for agg in (
        F.avg(raw[name]).alias(f"{raw[name]}_mean"),
        F.stddev_samp(raw[name]).alias(f"{raw[name]}_std"))])
    joined = base.crossJoin(F.broadcast(stats))
    out_cols = []
    for name in signals:
        x, m, s = F.col(raw[name]), F.col(f"{raw[name]}_mean"), F.col(f"{raw[name]}_std")
        z = F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((x - m) / s)
        if clip is not None:
            z = F.least(F.greatest(z, F.lit(-clip)), F.lit(clip))
        out_cols.append(z.alias(name))
    drop = [c for name in signals for c in (raw[name], f"{raw[name]}_mean", f"{raw[name]}_std")]
    return joined.select("*", *out_cols).drop(*drop)


def with_percentile_cuts(df: DataFrame, value: Column, cuts: Mapping[str, float],
                         exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Add one column per cut point: the population percentile of ``value``.

    Exact percentiles (linear interpolation between order statistics) come
    from ``exact_percentiles``, which never holds a whole population in one
    task; they are computed now and added as literals. ``exact=False`` uses
    ``percentile_approx``, one bounded aggregate joined back lazily.
    """
    if exact:
        long = df.select(F.lit("x").alias("column_name"), value.cast("double").alias("v"))
        got = exact_percentiles(long, list(cuts.values())).get("x", [None] * len(cuts))
        return df.select("*", *[F.lit(v).cast("double").alias(name) for name, v in zip(cuts, got)])
    aggs = [F.percentile_approx(value, q, accuracy).cast("double").alias(name)
            for name, q in cuts.items()]
    return df.crossJoin(F.broadcast(df.agg(*aggs)))


def rounded(col: Column, digits: int = ROUND_DIGITS) -> Column:
    """Round half up; used before comparing doubles with thresholds."""
    return F.round(col, digits)


def one_hots(value: Column, levels: Sequence[str], prefix: str) -> list[Column]:
    """1/0 integer columns ``prefix + level`` by exact equality; null gives 0."""
    return [F.coalesce((value == F.lit(level)).cast("int"), F.lit(0)).alias(prefix + level)
            for level in levels]


def exact_percentiles(values: DataFrame, qs: Sequence[float], group: str = "column_name",
                      value: str = "v", buckets: int = 64) -> dict[str, list[float | None]]:
    """Exact percentiles (linear interpolation between order statistics) of
    long ``(group, value)`` rows, with bounded memory in every task.

    Approximate cut points (bounded by their accuracy) cut each group's values
    into buckets; equal values always share a bucket. Bucket counts (groups x
    buckets rows) locate the bucket of every needed order statistic; only
    those buckets are read again, collapsed to (value, count) so that a value
    held by many rows is one row, and the statistic is found by a running
    count inside its bucket. Returns, per group, one value per ``qs`` entry
    (None for a group without values).
    """
    x = values.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(
        F.col("v").isNotNull())
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = {r["g"]: sorted(set(r["c"] or [])) for r in x.groupBy("g").agg(
        F.percentile_approx("v", fractions, 10000).alias("c")).collect()}
    cut_map = F.create_map(*[e for g, c in cuts.items()
                             for e in (F.lit(g), F.array(*[F.lit(float(v)) for v in c]).cast("array<double>"))])
    bucket = F.size(F.filter(F.coalesce(cut_map[F.col("g")], F.array().cast("array<double>")),
                             lambda c: c < F.col("v")))
    xb = x.withColumn("b", bucket)
    counts: dict[str, list[tuple[int, int]]] = {}
    for r in xb.groupBy("g", "b").agg(F.count(F.lit(1)).alias("n")).collect():
        counts.setdefault(r["g"], []).append((r["b"], r["n"]))
    wanted: dict[tuple[str, int], list[tuple[int, int]]] = {}
    plans: dict[str, list[tuple[float, int, int]]] = {}
    for g, bs in counts.items():
        bs.sort()
        n = sum(c for _, c in bs)
        starts, acc = {}, 0
        for b, c in bs:
            starts[b] = acc
            acc += c
        plans[g] = []
        for q in qs:
            pos = q * (n - 1)
            lo, hi = int(pos // 1), int(-(-pos // 1))
            plans[g].append((pos, lo, hi))
            for k in (lo, hi):
                b = max(b for b, s in starts.items() if s <= k)
                wanted.setdefault((g, b), []).append(k - starts[b])
    if not wanted:
        return {g: [None] * len(qs) for g in cuts}
    keys = F.array(*[F.struct(F.lit(g).alias("g"), F.lit(b).alias("b")) for g, b in wanted])
    picked = (xb.where(F.array_contains(keys, F.struct(F.col("g"), F.col("b"))))
              .groupBy("g", "b", "v").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("g", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = picked.select("g", "b", "v", (F.sum("n").over(w) - F.col("n")).alias("first"),
                         (F.sum("n").over(w) - 1).alias("last"))
    # Keep only the value runs that hold a needed rank (a few rows per group).
    hit = F.lit(False)
    for (g, b), ranks in wanted.items():
        for k in set(ranks):
            hit = hit | ((F.col("g") == g) & (F.col("b") == b) & (F.col("first") <= k) & (F.col("last") >= k))
    runs = runs.where(hit)
    located: dict[tuple[str, int], list[tuple[int, int, float]]] = {}
    for r in runs.collect():
        located.setdefault((r["g"], r["b"]), []).append((r["first"], r["last"], r["v"]))
    starts_by = {}
    for g, bs in counts.items():
        acc = 0
        for b, c in sorted(bs):
            starts_by[(g, b)] = acc
            acc += c

    def order_stat(g: str, k: int) -> float:
        b = max(b for (gg, b), s in starts_by.items() if gg == g and s <= k)
        local = k - starts_by[(g, b)]
        return next(v for first, last, v in located[(g, b)] if first <= local <= last)

    out = {}
    for g, plan in plans.items():
        out[g] = [order_stat(g, lo) + (pos - lo) * (order_stat(g, hi) - order_stat(g, lo))
                  for pos, lo, hi in plan]
    for g in cuts:
        out.setdefault(g, [None] * len(qs))
    return out
