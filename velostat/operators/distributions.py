"""Statistics behind the distribution charts: histograms on shared bins, Gaussian kernel densities
and box-plot summaries, each returned as a table.

Bin edges and the density grid come from a one-row min/max aggregate; counts are distributed
group-bys. Empty bins are filled from a generated bin list per group (``sequence``), not from a
cross join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.operators.joins import broadcast_if_small

# Values within this fraction of a bin width above an edge still count in the lower bin, so
# edges computed in floating point do not move a value to the next bin.
BIN_FUZZ = 1e-8


def bin_layout(values: DataFrame, value: str, bins: int) -> tuple[float, float, int] | None:
    """``(first_edge, width, bins)``: ``bins`` bins centred so the least and greatest values sit
    in the middle of the first and last bin; one unit-wide bin when all values are equal."""
    row = values.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    lo, hi = float(row["lo"]), float(row["hi"])
    if hi == lo:
        return lo - 0.5, 1.0, 1
    width = (hi - lo) / (bins - 1)
    return lo - width / 2, width, bins


def histogram(values: DataFrame, value: str, bins: int = 30, by: str | None = None) -> DataFrame:
    """Counts of ``value`` in right-closed bins shared by all groups, empty bins included.

    Returns ``[by,] bin, xmin, xmax, count``.
    """
    group = [by] if by else []
    schema_cols = group + ["bin", "xmin", "xmax", "count"]
    layout = bin_layout(values, value, bins)
    spark = values.sparkSession
    if layout is None:
        fields = [T.StructField(by, T.StringType())] if by else []
        fields += [
            T.StructField("bin", T.IntegerType()),
            T.StructField("xmin", T.DoubleType()),
            T.StructField("xmax", T.DoubleType()),
            T.StructField("count", T.LongType()),
        ]
        return spark.createDataFrame([], T.StructType(fields))
    first, width, nbins = layout
    raw = F.ceil((F.col(value) - F.lit(first)) / F.lit(width) - F.lit(BIN_FUZZ))
    bin_no = F.least(F.greatest(raw, F.lit(1)), F.lit(nbins)).cast("int")
    counts = values.where(F.col(value).isNotNull()).groupBy(*group, bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    if by:
        frame = values.select(by).distinct().select(by, F.explode(F.sequence(F.lit(1), F.lit(nbins))).alias("bin"))
        joined = frame.join(counts, frame[by].eqNullSafe(counts[by]) & (frame["bin"] == counts["bin"]), "left").select(
            frame[by], frame["bin"], counts["count"]
        )
    else:
        frame = spark.range(1, nbins + 1).select(F.col("id").cast("int").alias("bin"))
        joined = frame.join(counts, "bin", "left")
    return joined.select(
        *group,
        "bin",
        (F.lit(first) + (F.col("bin") - 1) * F.lit(width)).alias("xmin"),
        (F.lit(first) + F.col("bin") * F.lit(width)).alias("xmax"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    ).select(*schema_cols)


def bandwidths(values: DataFrame, value: str, by: str) -> DataFrame:
    """Per group: ``n`` and the rule-of-thumb bandwidth ``0.9 * min(sd, IQR / 1.34) * n^(-1/5)``.

    When that spread is 0 the standard deviation takes its place, then the absolute value; when that is
    0 too, the bandwidth is 1.
    Quartiles are exact per group (type 7).
    """
    stats = values.groupBy(by).agg(
        F.count(value).alias("n"),
        F.stddev_samp(value).alias("sd"),
        F.percentile(value, [0.25, 0.75]).alias("q"),
        F.max(F.abs(value)).alias("absval"),
    )
    iqr = F.col("q")[1] - F.col("q")[0]
    spread = F.least(F.col("sd"), iqr / 1.34)
    chosen = F.when(spread > 0, spread).when(F.col("sd") > 0, F.col("sd")).when(F.col("absval") > 0, F.col("absval"))
    return stats.select(by, "n", F.coalesce(F.lit(0.9) * chosen * F.pow(F.col("n"), -0.2), F.lit(1.0)).alias("bandwidth"))


def kernel_density(values: DataFrame, value: str, by: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on ``points`` grid points spanning the
    least to the greatest value of all groups; groups with fewer than two values are dropped.

    Repeated values are collapsed to (value, count) first, so the work is distinct values times
    the grid size. Returns ``by, point, x, bandwidth, density``.
    """
    row = values.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    spark = values.sparkSession
    if row is None or row["lo"] is None:
        schema = f"{by} string, point int, x double, bandwidth double, density double"
        return spark.createDataFrame([], schema)
    lo, hi = float(row["lo"]), float(row["hi"])
    step = (hi - lo) / (points - 1)
    known = values.where(F.col(value).isNotNull())
    bw = broadcast_if_small(bandwidths(known, value, by).where(F.col("n") >= 2))
    distinct = known.groupBy(by, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    grid = distinct.join(bw, distinct[by].eqNullSafe(bw[by])).select(
        distinct[by], "_v", "_c", "n", "bandwidth", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    )
    x = F.lit(lo) + (F.col("point") - 1) * F.lit(step)
    z = (x - F.col("_v")) / F.col("bandwidth")
    term = F.col("_c") * F.exp(-z * z / 2) / (F.col("n") * F.col("bandwidth") * F.lit(math.sqrt(2 * math.pi)))
    dens = grid.groupBy(by, "point").agg(F.sum(term).alias("density"), F.first("bandwidth").alias("bandwidth"))
    return dens.select(by, F.col("point").cast("int"), x.alias("x"), "bandwidth", "density")


def boxplot_stats(values: DataFrame, value: str, by: str) -> DataFrame:
    """Per group: ``n``, type-7 ``q1``, ``median``, ``q3``, ``iqr`` and the whiskers: the furthest
    values within 1.5 IQR of the box, never inside it."""
    q = values.groupBy(F.col(by).alias("_g")).agg(
        F.count(value).alias("n"), F.percentile(value, [0.25, 0.5, 0.75]).alias("_q")
    )
    q = q.select("_g", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = broadcast_if_small(q.select(F.col("_g").alias("_fg"), "q1", "q3", "iqr"))
    joined = values.join(fences, values[by].eqNullSafe(F.col("_fg")))
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = joined.groupBy(F.col("_fg").alias("_wg")).agg(
        F.min(F.when(F.col(value) >= low_fence, F.col(value))).alias("_lw"),
        F.max(F.when(F.col(value) <= high_fence, F.col(value))).alias("_uw"),
    )
    out = q.join(whiskers, F.col("_g").eqNullSafe(F.col("_wg")))
    return out.select(
        F.col("_g").alias(by),
        "n",
        "q1",
        "median",
        "q3",
        "iqr",
        F.least(F.col("_lw"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_uw"), F.col("q3")).alias("upper_whisker"),
    )


def boxplot_outliers(values: DataFrame, value: str, by: str) -> DataFrame:
    """Rows whose value lies strictly beyond the 1.5 IQR fences of their group."""
    q = values.groupBy(by).agg(F.percentile(value, [0.25, 0.75]).alias("_q"))
    q = broadcast_if_small(q.select(F.col(by).alias("_g"), F.col("_q")[0].alias("_q1"), F.col("_q")[1].alias("_q3")))
    joined = values.join(q, values[by].eqNullSafe(q["_g"]))
    iqr = F.col("_q3") - F.col("_q1")
    beyond = (F.col(value) < F.col("_q1") - 1.5 * iqr) | (F.col(value) > F.col("_q3") + 1.5 * iqr)
    return joined.where(beyond).select(*values.columns)
