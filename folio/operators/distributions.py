"""Histograms, kernel density curves and quantiles of numeric series.

A series is a group of rows sharing the values of ``keys`` (for example one
newspaper title, or one named measurement after an unpivot). Every statistic
is computed for all series at once, as distributed aggregations:

* Rows are first reduced to value counts ``(keys, x, c)``, so later steps move
  one row per distinct value, never one per input row. The counts are
  checkpointed once: every later statistic (count, range, deviation, ranks,
  bins, curves) reads them, and the input is scanned and parsed only once.
* Exact quantiles come from global ranks. Value counts are range-partitioned
  on ``(keys, x)``, so one series with very many distinct values is spread
  over many tasks; each task ranks its slice and adds the counts of the slices
  before it.
* Per-series parameters (bin edges, bandwidths, grids) are small tables with
  one row, or one row per grid point, per series. They are joined without a
  hint: adaptive execution broadcasts them after measuring their size and
  falls back to a shuffled join when there are too many series.

Histogram rule (the Freedman-Diaconis bin width, capped at 50 bins):
``w = 2 * IQR / n^(1/3)``; ``k = 1`` if ``n < 2``, else ``min(50, ceil((max -
min) / w))`` if ``w > 0``, else ``min(50, floor(sqrt(n)))``. The range is
``[min, max]``, widened by 0.5 on each side when ``min = max``; value ``x``
falls in bin ``least(floor((x - a) * k / (b - a)), k - 1)``; density is
``count / (n * width)``. Empty bins are emitted.

Density rule (Gaussian kernel, Scott's bandwidth): ``h = s * n^(-1/5)`` with
``s`` the sample standard deviation, evaluated on 100 even points from
``min - 3h`` to ``max + 3h``. Series with fewer than two values or no variance
have no curve.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import shared_folder

MAX_BINS = 50
GRID_POINTS = 100


def finite_values(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """``(keys, x)`` with ``x`` as a double, null and NaN dropped."""
    x = value.cast("double")
    return df.select(*keys, x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))


def value_counts(values: DataFrame, keys: list[str]) -> DataFrame:
    """One row per series and distinct value, with its count ``c``."""
    return values.groupBy(*keys, "x").agg(F.count("*").alias("c"))


def stage_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Value counts in slices by key and value, checkpointed so that several statistics can share them.

    Each row keeps the number of its slice. Slices must not be cut again for
    each use: where a cut falls is drawn from a sample.
    """
    shared_folder(counts.sparkSession)
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counts.repartitionByRange(parts, *keys, "x").withColumn("_slice", F.spark_partition_id()).checkpoint()


def staged_counts(values: DataFrame, keys: list[str]) -> DataFrame:
    """The value counts of ``values``, staged."""
    return stage_counts(value_counts(values, keys), keys)


def series_stats(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: ``n``, ``lo_x``, ``hi_x`` and the sample standard deviation.

    Computed from value counts in two passes (mean, then squared deviations),
    which is as accurate as a one-pass deviation over the rows.
    """
    first = counts.groupBy(*keys).agg(
        F.sum("c").alias("n"),
        F.min("x").alias("lo_x"),
        F.max("x").alias("hi_x"),
        (F.sum(F.col("c") * F.col("x")) / F.sum("c")).alias("_mean"),
    )
    dev = F.col("x") - F.col("_mean")
    spread = (
        counts.join(first.select(*keys, "_mean"), keys)
        .groupBy(*keys)
        .agg(F.sum(F.col("c") * dev * dev).alias("_ss"))
    )
    sd = F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1)))
    return first.join(spread, keys).select(*keys, "n", "lo_x", "hi_x", sd.alias("sd"))


def ranked_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Value counts with global ranks: ``r0`` (first 0-based rank) and ``r1``.

    The values of one series are spread over slices. Within a slice a running
    sum gives local ranks; the totals of the slices before it, a table of one
    row per slice and series, give the offset. Counts are staged unless they are already.
    """
    if "_slice" not in counts.columns:
        counts = stage_counts(counts, keys)
    local = Window.partitionBy("_slice", *keys).orderBy("x").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = counts.withColumn("_upto", F.sum("c").over(local))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        counts.groupBy(*keys, "_slice")
        .agg(F.sum("c").alias("_total"))
        .withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)))
        .drop("_total")
    )
    return (
        within.join(offsets, [*keys, "_slice"])
        .select(
            *keys,
            "x",
            "c",
            (F.col("_offset") + F.col("_upto") - F.col("c")).alias("r0"),
            (F.col("_offset") + F.col("_upto")).alias("r1"),
        )
    )


def exact_quantiles(
    counts: DataFrame, stats: DataFrame, keys: list[str], probs: dict[str, float]
) -> DataFrame:
    """Quantiles by linear interpolation at position ``p * (n - 1)``.

    Returns ``keys`` and one double column per entry of ``probs``; ``stats``
    must hold ``n`` per series.
    """
    ranks = ranked_counts(counts, keys).join(stats.select(*keys, "n"), keys)
    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        i = F.floor(pos)
        j = F.least(i + 1, F.col("n") - 1)
        aggs.append(F.min(F.when((F.col("r0") <= i) & (i < F.col("r1")), F.col("x"))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when((F.col("r0") <= j) & (j < F.col("r1")), F.col("x"))).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - i).alias(f"_{name}_frac"))
    picked = ranks.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        # Between equal or infinite neighbours nothing is interpolated.
        out.append(F.when((frac == 0) | (lo == hi) | (lo == float("-inf")), lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return picked.select(*out)


def approx_quantiles(
    values: DataFrame, keys: list[str], probs: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Quantiles from a mergeable sketch, with the exact count ``n``.

    Each quantile is a data value whose rank is within ``n / accuracy`` of the
    exact one. Memory per series is bounded by ``accuracy``, whatever the
    number of rows, and the sketches merge map-side like any aggregate.
    """
    names = list(probs)
    q = F.percentile_approx("x", [probs[n] for n in names], accuracy)
    return values.groupBy(*keys).agg(F.count("*").alias("n"), q.alias("_q")).select(
        *keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def _bin_params(stats: DataFrame, quartiles: DataFrame, keys: list[str]) -> DataFrame:
    # One row per series: n, range [a, b] and bin count k.
    n = F.col("n")
    w = 2 * (F.col("q3") - F.col("q1")) / F.pow(n, F.lit(1.0 / 3.0))
    span = F.col("hi_x") - F.col("lo_x")
    k = (
        F.when(n < 2, F.lit(1))
        .when(w > 0, F.least(F.lit(MAX_BINS), F.ceil(span / w)))
        .otherwise(F.least(F.lit(MAX_BINS), F.floor(F.sqrt(n))))
    ).cast("int")
    same = F.col("lo_x") == F.col("hi_x")
    a = F.when(same, F.col("lo_x") - 0.5).otherwise(F.col("lo_x"))
    b = F.when(same, F.col("hi_x") + 0.5).otherwise(F.col("hi_x"))
    return stats.join(quartiles, keys).select(
        *keys, "n", a.alias("a"), b.alias("b"), F.greatest(k, F.lit(1)).alias("k")
    )


def histogram_from(
    counts: DataFrame, stats: DataFrame, quartiles: DataFrame, keys: list[str]
) -> DataFrame:
    """Bins of every series given its value counts, stats and quartiles."""
    params = _bin_params(stats, quartiles, keys)
    a, b, k = F.col("a"), F.col("b"), F.col("k")
    index = F.least(F.floor((F.col("x") - a) * k / (b - a)), k - 1).cast("int")
    filled = (
        counts.join(params.select(*keys, "a", "b", "k"), keys)
        .groupBy(*keys, index.alias("bin"))
        .agg(F.sum("c").alias("count"))
    )
    i = F.col("bin")
    bins = params.select(
        *keys, "n", "a", "b", "k", F.explode(F.sequence(F.lit(0), k - 1)).alias("bin")
    ).select(
        *keys,
        "n",
        "bin",
        (a + i * (b - a) / k).alias("lo"),
        (a + (i + 1) * (b - a) / k).alias("hi"),
    )
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return bins.join(filled, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        "lo",
        "hi",
        count.alias("count"),
        (count / (F.col("n") * (F.col("hi") - F.col("lo")))).alias("density"),
    )


def histogram_of_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Histogram of every series given its value counts."""
    stats = series_stats(counts, keys)
    quartiles = exact_quantiles(counts, stats, keys, {"q1": 0.25, "q3": 0.75})
    return histogram_from(counts, stats, quartiles, keys)


def histogram(values: DataFrame, keys: list[str]) -> DataFrame:
    """Histogram of ``(keys, x)`` rows with exact interpolated quartiles.

    Returns ``(keys, bin, lo, hi, count, density)``; series without values
    give no rows.
    """
    return histogram_of_counts(staged_counts(values, keys), keys)


def approx_histogram(values: DataFrame, keys: list[str], accuracy: int = 10000) -> DataFrame:
    """As ``histogram``, with quartiles from a sketch whose rank error is at
    most ``n / accuracy``; count, range and bins stay exact."""
    counts = staged_counts(values, keys)
    stats = series_stats(counts, keys)
    quartiles = approx_quantiles(values, keys, {"q1": 0.25, "q3": 0.75}, accuracy).drop("n")
    return histogram_from(counts, stats, quartiles, keys)


def density(values: DataFrame, keys: list[str], points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of every series on ``points`` grid points.

    Returns ``(keys, point, x, density)``. Each distinct value is weighted by
    its count, so the work is distinct values times grid points.
    """
    return density_of_counts(staged_counts(values, keys), keys, points)


def density_of_counts(counts: DataFrame, keys: list[str], points: int = GRID_POINTS) -> DataFrame:
    """The density curves of every series given its value counts."""
    stats = series_stats(counts, keys).where((F.col("n") >= 2) & (F.col("sd") > 0))
    h = F.col("sd") * F.pow(F.col("n"), F.lit(-0.2))
    params = stats.select(*keys, "n", h.alias("h"), "lo_x", "hi_x")
    start = F.col("lo_x") - 3 * F.col("h")
    stop = F.col("hi_x") + 3 * F.col("h")
    j = F.col("point")
    grid = params.select(
        *keys, "n", "h", start.alias("_g0"), stop.alias("_g1"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    ).select(
        *keys, "n", "h", "point",
        (F.col("_g0") + j * (F.col("_g1") - F.col("_g0")) / (points - 1)).alias("g"),
    )
    z = (F.col("g") - F.col("x")) / F.col("h")
    kernel = F.col("c") * F.exp(-(z * z) / 2)
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    return (
        counts.join(grid, keys)
        .groupBy(*keys, "point", "g", "n", "h")
        .agg(F.sum(kernel).alias("_sum"))
        .select(
            *keys,
            F.col("point").cast("int").alias("point"),
            F.col("g").alias("x"),
            (F.col("_sum") / norm).alias("density"),
        )
    )


def distribution(values: DataFrame, keys: list[str]) -> DataFrame:
    """Histogram and curve of every series in long form.

    Returns ``(keys, kind, position, x, density)``: ``kind`` is ``histogram``
    (position = bin, x = bin midpoint) or ``curve`` (position = grid point,
    x = grid value).
    """
    counts = staged_counts(values, keys)
    hist = histogram_of_counts(counts, keys).select(
        *keys,
        F.lit("histogram").alias("kind"),
        F.col("bin").alias("position"),
        ((F.col("lo") + F.col("hi")) / 2).alias("x"),
        "density",
    )
    curve = density_of_counts(counts, keys).select(
        *keys, F.lit("curve").alias("kind"), F.col("point").alias("position"), "x", "density"
    )
    return hist.unionByName(curve)
