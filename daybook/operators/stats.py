"""Aggregations: keyed totals, density histograms, normal overlays, quantiles.

Histogram bounds come from scalar subqueries over the same input, so the whole
histogram is one lazy plan: Catalyst merges the bound subqueries, and the bin
counts are a map-side-combined aggregation of at most ``bins`` groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import MONEY_TYPE


def group_sum(
    df: DataFrame,
    keys: str | Iterable[str],
    value: Column | str,
    alias: str = "total",
    drop_null_keys: bool = True,
) -> DataFrame:
    """Exact total of ``value`` per key; a group with no non-NULL value totals 0."""
    names = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value) if isinstance(value, str) else value
    src = df
    if drop_null_keys:
        for k in names:
            src = src.where(F.col(k).isNotNull())
    return src.groupBy(*names).agg(F.coalesce(F.sum(v), F.lit(0).cast(MONEY_TYPE)).alias(alias))


def density_histogram(
    df: DataFrame,
    value_col: str,
    bins: int = 50,
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Equal-width density histogram of a numeric column, one row per bin, empty bins included.

    Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)`` with ``w = (hi - lo) / bins``;
    the last bin also holds ``hi``. Equal bounds widen by 0.5 each way. NULL and
    NaN are ignored. ``density = count / (values * w)``. No rows when there are
    no values. Pass ``bounds`` to skip finding them.

    The bounds and the value count are one scalar subquery (a single struct),
    projected once into a column and referenced by name, so Spark computes them
    in one small aggregation and reuses the result on both sides of the plan.

    Columns: ``bin int, bin_lo double, bin_hi double, count bigint, density double``.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    spark = df.sparkSession
    vals = df.select(F.col(value_col).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    if bounds is not None:
        vals = vals.where(F.col("x").between(float(bounds[0]), float(bounds[1])))
    lo_agg = F.lit(float(bounds[0])) if bounds is not None else F.min("x")
    hi_agg = F.lit(float(bounds[1])) if bounds is not None else F.max("x")
    summary = vals.agg(F.struct(lo_agg.alias("lo"), hi_agg.alias("hi"), F.count(F.lit(1)).alias("n")).alias("s")).scalar()

    def with_bounds(frame: DataFrame) -> DataFrame:
        same = F.col("_s.lo") == F.col("_s.hi")
        lo = F.when(same, F.col("_s.lo") - F.lit(0.5)).otherwise(F.col("_s.lo"))
        hi = F.when(same, F.col("_s.hi") + F.lit(0.5)).otherwise(F.col("_s.hi"))
        b = frame.withColumns({"_lo": lo, "_hi": hi, "_n": F.col("_s.n")})
        return b.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))).drop("_s")

    def edge(i: Column) -> Column:
        return F.col("_lo") + i.cast("double") * F.col("_w")

    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("_lo")) / F.col("_w")).cast("int"), F.lit(0)), F.lit(bins - 1))
    fixed = (
        F.when(F.col("x") < edge(F.col("g")), F.col("g") - 1)
        .when((F.col("g") < bins - 1) & (F.col("x") >= edge(F.col("g") + 1)), F.col("g") + 1)
        .otherwise(F.col("g"))
    )
    # No filter may refer to the summary: Catalyst would push it below the
    # projection and copy the subquery into it.
    counts = (
        with_bounds(vals.withColumn("_s", summary))
        .withColumn("g", guess)
        .groupBy(fixed.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    one_row = spark.range(1).select(summary.alias("_s"))
    bin_ids = F.when(F.col("_s.n") > 0, F.sequence(F.lit(0), F.lit(bins - 1)))
    grid = with_bounds(one_row.select(F.explode(bin_ids).alias("bin"), "_s"))
    # counts has at most `bins` rows, so broadcasting it is bounded by the bin count.
    out = grid.join(F.broadcast(counts), "bin", "left")
    c = F.coalesce(F.col("count"), F.lit(0))
    return out.select(
        F.col("bin"),
        edge(F.col("bin")).alias("bin_lo"),
        edge(F.col("bin") + 1).alias("bin_hi"),
        c.cast("bigint").alias("count"),
        (c / (F.col("_n").cast("double") * F.col("_w"))).alias("density"),
    )


def normal_pdf(x: Column, mu: Column, sigma: Column) -> Column:
    """Normal density ``exp(-((x - mu) / sigma)^2 / 2) / (sqrt(2 pi) sigma)``."""
    z = (x - mu) / sigma
    return F.exp(F.lit(-0.5) * z * z) / (F.lit(math.sqrt(2.0 * math.pi)) * sigma)


def normal_overlay(
    hist: DataFrame,
    values: DataFrame,
    value_col: str,
    mu: float | None = None,
    sigma: float | None = None,
) -> DataFrame:
    """Normal density at both edges of each histogram bin.

    ``mu`` and ``sigma`` default to the mean and population standard deviation
    of ``values[value_col]`` (one scalar subquery); a ``sigma`` that is not
    positive fails the job.
    """
    if sigma is not None and not float(sigma) > 0:
        raise ValueError(f"sigma must be positive, got {sigma}")
    x = values.select(F.col(value_col).cast("double").alias("x")).where(F.col("x").isNotNull())
    mu_agg = F.lit(float(mu)) if mu is not None else F.avg("x")
    sigma_agg = F.lit(float(sigma)) if sigma is not None else F.stddev_pop("x")
    params = x.agg(F.struct(mu_agg.alias("mu"), sigma_agg.alias("sigma")).alias("p")).scalar()
    checked = F.when(F.col("_p.sigma") > 0, F.col("_p.sigma")).otherwise(F.raise_error(F.lit("sigma must be positive")).cast("double"))
    with_params = hist.withColumn("_p", params).withColumns({"_mu": F.col("_p.mu"), "_sigma": checked})
    return with_params.select(
        "bin",
        "bin_lo",
        "bin_hi",
        "density",
        normal_pdf(F.col("bin_lo"), F.col("_mu"), F.col("_sigma")).alias("pdf_lo"),
        normal_pdf(F.col("bin_hi"), F.col("_mu"), F.col("_sigma")).alias("pdf_hi"),
    )


def approx_quantiles(
    df: DataFrame,
    keys: str | Iterable[str],
    value: Column | str,
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    accuracy: int = 10000,
) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per key in one aggregation pass.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation before the shuffle); its rank error is at most ``n / accuracy``.
    """
    names_k = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value) if isinstance(value, str) else value
    q = F.percentile_approx(v, list(probabilities), accuracy)
    agg = df.where(v.isNotNull()).groupBy(*names_k).agg(F.count(v).alias("n"), q.alias("_q"))
    return agg.select(*names_k, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
