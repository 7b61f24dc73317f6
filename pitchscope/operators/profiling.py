"""Exploratory statistics: histograms, correlations, binned joint counts."""

from __future__ import annotations

from collections.abc import Sequence
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_width_bin(c: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin 1..bins of [lo, hi] with equal widths; the maximum falls in the last bin.

    A zero-width range puts everything in bin 1.
    """
    if hi == lo:
        return F.lit(1)
    width = (hi - lo) / bins
    b = F.floor((c - F.lit(lo)) / F.lit(width)).cast("int") + 1
    return F.least(F.greatest(b, F.lit(1)), F.lit(bins))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the non-null values, empty bins included.

    One pass for the range, one grouped count; the bin frame has ``bins`` rows.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v"))
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    if rng["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, rows bigint")
    lo, hi = float(rng["lo"]), float(rng["hi"])
    width = (hi - lo) / bins
    counts = vals.groupBy(equal_width_bin(F.col("v"), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                         (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def pearson(a: str, b: str) -> tuple[Column, Column]:
    """(pairwise-complete row count, Pearson correlation or null) of two columns.

    Uses the centred sums of squares, which are exactly 0 for a constant
    column, so a constant side gives null instead of an error.
    """
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    n = F.regr_count(y, x)
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return n, r


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every ordered pair of columns with its pairwise-complete row count and Pearson r.

    Rows are grouped by their null pattern: inside one pattern every present
    column is complete, so sums and cross products of the mean-centred values
    per pattern (a few groups, each a single partially aggregated pass) give
    every pair's moments.  The pairwise coefficients are then combined from
    at most 2^d small rows.  A side that is constant over the pair's rows
    gives null.
    """
    d = len(cols)
    xs = [F.col(c).cast("double") for c in cols]
    means = df.agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]).first()
    centred = [F.coalesce(x - F.lit(means[f"m{i}"] or 0.0), F.lit(0.0)) for i, x in enumerate(xs)]
    mask = F.lit(0)
    for i, x in enumerate(xs):
        mask = mask + F.when(x.isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(centred[i]).alias(f"s{i}") for i in range(d)]
    aggs += [f(x).alias(f"{name}{i}") for i, x in enumerate(xs) for f, name in ((F.min, "lo"), (F.max, "hi"))]
    aggs += [F.sum(centred[i] * centred[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    groups = df.groupBy(mask.alias("mask")).agg(*aggs).collect()

    cells = []
    for i in range(d):
        for j in range(d):
            lo, hi = min(i, j), max(i, j)
            n = sx = sy = sxx = syy = sxy = 0.0
            used = []
            for g in groups:
                m = g["mask"]
                if not (m >> i) & 1 or not (m >> j) & 1:
                    continue
                used.append(g)
                n += g["n"]
                sx += g[f"s{i}"]
                sy += g[f"s{j}"]
                sxx += g[f"p{i}_{i}"]
                syy += g[f"p{j}_{j}"]
                sxy += g[f"p{lo}_{hi}"]
            r = None
            # Rounding can leave a constant column a tiny variance; its bounds are exact.
            varies = all(min(g[f"lo{k}"] for g in used) < max(g[f"hi{k}"] for g in used) for k in (i, j)) if used else False
            if n >= 2 and varies:
                vx = sxx - sx * sx / n
                vy = syy - sy * sy / n
                if vx > 0 and vy > 0:
                    r = max(-1.0, min(1.0, (sxy - sx * sy / n) / math.sqrt(vx * vy)))
            cells.append((cols[i], cols[j], int(n), r))
    return df.sparkSession.createDataFrame(
        cells, "col_a string, col_b string, pairs bigint, correlation double")


def joint_bins(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Counts of (x bin, y bin) over rows where both are non-null; non-empty cells only."""
    both = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    r = both.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if r[0] is None:
        return df.sparkSession.createDataFrame([], "x_bin int, y_bin int, rows bigint")
    return (both.groupBy(equal_width_bin(F.col("x"), float(r[0]), float(r[1]), bins).alias("x_bin"),
                         equal_width_bin(F.col("y"), float(r[2]), float(r[3]), bins).alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("rows")))


def uniform_row_sample(df: DataFrame, cols: Sequence[str], n: int, seed: int) -> DataFrame:
    """Uniform sample without replacement of min(n, rows) rows, repeats as separate rows.

    Identical rows are interchangeable in the output, so rows are first
    counted per 128-bit hash of their content (partially aggregated, so a huge
    group of copies is never one task's burden).  A content seen c times takes the
    smallest min(c, n) of c seeded uniforms, generated directly as order
    statistics: the i-th smallest of c uniforms is
    ``1 - prod_{j<=i} (1 - v_j)^(1 / (c - j + 1))`` with fresh uniforms v_j.
    The n smallest values over all contents pick the sample, which depends
    only on the seed and the data, never on partitioning.  Only the chosen
    rows are then read in full; no other row is shuffled.
    """
    from pitchscope.functions.hashing import seeded_uniform
    from pyspark.sql import Window

    # The hash skips nulls, so where they stand is hashed too.
    content = [*(F.col(c) for c in cols), *(F.col(c).isNull() for c in cols)]
    keyed = df.select(*cols, F.xxhash64(*content).alias("_h"), F.xxhash64(F.lit("second"), *content).alias("_g"))
    expanded = keyed.groupBy("_h", "_g").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_j", F.explode(F.sequence(F.lit(1), F.least(F.col("_c"), F.lit(n)))))
    v = seeded_uniform(seed, "row-sample", F.col("_h"), F.col("_g"), F.col("_j"))
    term = F.log1p(-v) / (F.col("_c") - F.col("_j") + 1)
    w = Window.partitionBy("_h", "_g").orderBy("_j").rowsBetween(Window.unboundedPreceding, 0)
    ordered = expanded.withColumn("_u", -F.expm1(F.sum(term).over(w)))
    chosen = (ordered.orderBy("_u", "_h", "_g", "_j").limit(n)
              .groupBy("_h", "_g").agg(F.count(F.lit(1)).cast("int").alias("_times")))
    # At most n short rows are broadcast.
    return (keyed.join(F.broadcast(chosen), ["_h", "_g"]).dropDuplicates(["_h", "_g"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*cols))
