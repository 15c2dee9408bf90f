"""Statistical tests as aggregations plus column expressions.

Each test reduces the table to a few moments or cell counts in one pass; the
statistic and its p-value are expressions over those aggregated rows. Tail
probabilities come from the Apache Commons Math classes shipped with Spark,
called through ``reflect`` on the (few) aggregated rows only.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z: erfc(|z| / sqrt 2)."""
    return _reflect_double("org.apache.commons.math3.special.Erf", "erfc", F.abs(z) / F.sqrt(F.lit(2.0)))


def chi2_upper_p(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for a chi-square X with ``dof`` degrees of freedom (regularised upper gamma)."""
    return _reflect_double(
        "org.apache.commons.math3.special.Gamma", "regularizedGammaQ", dof.cast("double") / 2, stat.cast("double") / 2
    )


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's T with (fractional) ``dof``: I_{dof/(dof+t^2)}(dof/2, 1/2)."""
    x = dof / (dof + t * t)
    return _reflect_double(
        "org.apache.commons.math3.special.Beta", "regularizedBeta", x.cast("double"), (dof / 2).cast("double"),
        F.lit(0.5),
    )


def pairwise_correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both values are present.

    Null when fewer than two such rows or either side is constant on them.
    One aggregation computes all pairs.
    """
    aggs = []
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    for i, j in pairs:
        x, y = F.col(f"`{columns[i]}`"), F.col(f"`{columns[j]}`")
        aggs += [
            F.regr_count(y, x).alias(f"n_{i}_{j}"),
            F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
            F.regr_syy(y, x).alias(f"syy_{i}_{j}"),
            F.regr_sxy(y, x).alias(f"sxy_{i}_{j}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, j in pairs:
        n, sxx, syy, sxy = (F.col(f"{p}_{i}_{j}") for p in ("n", "sxx", "syy", "sxy"))
        ok = (n >= 2) & (sxx > 0) & (syy > 0)
        value = F.lit(1.0) if i == j else F.try_divide(sxy, F.sqrt(sxx * syy))
        corr = F.when(ok, value)
        rows.append(F.struct(F.lit(columns[i]).alias("feature_a"), F.lit(columns[j]).alias("feature_b"), corr.alias("corr")))
        if i != j:
            rows.append(
                F.struct(F.lit(columns[j]).alias("feature_a"), F.lit(columns[i]).alias("feature_b"), corr.alias("corr"))
            )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def welch_from_moments(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column) -> dict[str, Column]:
    """Welch's t statistic, Welch-Satterthwaite degrees of freedom, two-sided p and Cohen's d."""
    a, b = v1 / n1, v2 / n2
    se = F.sqrt(a + b)
    t = F.try_divide(m1 - m2, se)
    dof = F.try_divide((a + b) * (a + b), a * a / (n1 - 1) + b * b / (n2 - 1))
    pooled = F.sqrt(((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2))
    d = F.when(pooled == 0, F.lit(0.0)).otherwise(F.try_divide(m1 - m2, pooled))
    return {"t": t, "dof": dof, "p": t_two_sided_p(t, dof), "d": d}


def two_proportion_z(x1: Column, n1: Column, x2: Column, n2: Column) -> dict[str, Column]:
    """Pooled two-proportion z test, two-sided; null when the standard error is 0."""
    p1, p2 = x1 / n1, x2 / n2
    pool = (x1 + x2) / (n1 + n2)
    se = F.sqrt(pool * (1 - pool) * (1 / n1 + 1 / n2))
    z = F.when(se > 0, (p1 - p2) / se)
    return {"z": z, "p": normal_two_sided_p(z), "effect": p1 - p2}


def chi_square_table(cells: DataFrame, group: list[str], row: str, col: str, count: str = "n") -> DataFrame:
    """Chi-square test of independence per ``group`` from long cell counts.

    ``cells`` holds one row per non-empty (group, row, col) cell; absent cells
    count as 0. With one degree of freedom each ``|o - e|`` shrinks by up to
    0.5 (Yates' correction). Returns ``group..., chi2, dof, p, cramers_v, n,
    n_rows, n_cols``; tables smaller than 2 x 2 give null statistics.
    """
    g = Window.partitionBy(*group)
    by_row = Window.partitionBy(*group, row)
    by_col = Window.partitionBy(*group, col)
    margins = cells.select(
        *group, row, col, F.col(count).cast("double").alias("_o"),
        F.sum(count).over(by_row).cast("double").alias("_r"),
        F.sum(count).over(by_col).cast("double").alias("_c"),
        F.sum(count).over(g).cast("double").alias("_n"),
    )
    rows_of = margins.select(*group, row, "_r", "_n").distinct()
    cols_of = margins.select(*group, col, "_c").distinct()
    grid = rows_of.join(cols_of, group)
    full = grid.join(margins.select(*group, row, col, "_o"), [*group, row, col], "left").fillna({"_o": 0.0})
    shape = (
        full.groupBy(*group)
        .agg(F.count_distinct(row).alias("n_rows"), F.count_distinct(col).alias("n_cols"))
    )
    full = full.join(shape, group)
    e = F.col("_r") * F.col("_c") / F.col("_n")
    dof = (F.col("n_rows") - 1) * (F.col("n_cols") - 1)
    diff = F.abs(F.col("_o") - e)
    corrected = F.when(dof == 1, F.greatest(diff - F.least(F.lit(0.5), diff), F.lit(0.0))).otherwise(diff)
    per_cell = full.select(*group, "n_rows", "n_cols", "_n", (corrected * corrected / e).alias("_term"))
    out = per_cell.groupBy(*group).agg(
        F.sum("_term").alias("chi2"),
        F.first("_n").alias("n"),
        F.first("n_rows").alias("n_rows"),
        F.first("n_cols").alias("n_cols"),
    )
    ok = (F.col("n_rows") >= 2) & (F.col("n_cols") >= 2)
    dof_c = ((F.col("n_rows") - 1) * (F.col("n_cols") - 1)).cast("double")
    k = F.least(F.col("n_rows") - 1, F.col("n_cols") - 1)
    return out.select(
        *group,
        F.when(ok, F.col("chi2")).alias("chi2"),
        F.when(ok, dof_c).alias("dof"),
        F.when(ok, chi2_upper_p(F.col("chi2"), dof_c)).alias("p"),
        F.when(ok & (F.col("n") > 0) & (k > 0), F.sqrt(F.col("chi2") / F.col("n") / k)).alias("cramers_v"),
        F.col("n").cast("bigint").alias("n"),
        "n_rows",
        "n_cols",
    )
