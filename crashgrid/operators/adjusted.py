"""Rates and effects that allow for what else differs: strata, small counts and time."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.schema import ROAD_FLAGS

ADJUSTED_FACTORS = (*ROAD_FLAGS, "is_weekend", "is_rush_hour", "is_night")


def odds_ratios(rows: DataFrame, factors: Sequence[str] = ADJUSTED_FACTORS, strata: Sequence[str] = ("State", "year", "weather_group"), outcome: str = "high_risk") -> DataFrame:
    """``factor, n, crude_odds_ratio, adjusted_odds_ratio`` of the outcome for each 0/1 factor.

    The adjusted ratio (Mantel-Haenszel) compares only rows of the same stratum. Rows where a
    factor is null are left out for that factor. A ratio is null when its divisor is 0. One scan
    counts all factors in each stratum; everything after it works on those counts.
    """
    bad = F.col(outcome) == 1
    cells = {"a": lambda f: (f == 1) & bad, "b": lambda f: (f == 1) & ~bad, "c": lambda f: (f == 0) & bad, "d": lambda f: (f == 0) & ~bad}
    counts = rows.groupBy(*strata).agg(*(F.struct(*(F.count_if(test(F.col(f))).alias(c) for c, test in cells.items())).alias(f"f{i}") for i, f in enumerate(factors)))
    each = counts.select(F.explode(F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f"f{i}").alias("k")) for i, f in enumerate(factors)))).alias("s")).select("s.factor", "s.k.*")
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    t = a + b + c + d
    sums = each.groupBy("factor").agg(
        F.sum(F.col("a") + F.col("b") + F.col("c") + F.col("d")).alias("n"), *(F.sum(x).cast("double").alias(f"sum_{x}") for x in "abcd"),
        F.sum(F.when(t > 0, a * d / t)).alias("up"), F.sum(F.when(t > 0, b * c / t)).alias("down"),
    )
    crude = F.try_divide(F.col("sum_a") * F.col("sum_d"), F.col("sum_b") * F.col("sum_c"))
    every = rows.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    return every.join(sums, "factor", "left").select("factor", F.coalesce("n", F.lit(0)).alias("n"), crude.alias("crude_odds_ratio"), F.try_divide("up", "down").alias("adjusted_odds_ratio"))


def shrunk_rates(counts: DataFrame, n: str = "n_accidents", events: str = "n_events") -> DataFrame:
    """``counts`` with ``raw_rate`` and ``shrunk_rate``, the rate drawn towards that of all regions (empirical Bayes).

    The fewer incidents a region has, the less its own rate counts. How much rates truly differ
    between regions is estimated from their spread beyond what chance alone gives. A region
    without incidents has no raw rate and gets the overall one, which is null if no region has any.
    """
    rate = F.col(events) / F.col(n)
    used = counts.where(F.col(n) > 0)
    mean = used.agg((F.sum(events) / F.sum(n)).alias("m"), F.avg(n).alias("size"), F.sum(F.col(events) * rate).alias("squares"), F.sum(n).alias("total"))
    m = F.col("m")
    spread = F.greatest(F.col("squares") / F.col("total") - m * m, F.lit(0.0)) - m * (1 - m) / F.col("size")
    prior = mean.select(F.struct("m", F.greatest(spread, F.lit(0.0)).alias("between"), (m * (1 - m)).alias("chance"))).scalar()
    rows = counts.withColumn("prior", prior).withColumn("raw_rate", F.when(F.col(n) > 0, F.try_divide(events, n)))
    m, between, chance = (F.col(f"prior.{c}") for c in ("m", "between", "chance"))
    own = F.try_divide(between, between + F.try_divide(chance, F.col(n)))
    return rows.withColumn("shrunk_rate", F.when((F.col(n) > 0) & (between > 0), m + (F.col("raw_rate") - m) * own).otherwise(m)).drop("prior")


def level_shifts(totals: list[int], events: list[int], penalty: float = 3.0) -> list[int]:
    """Places where a series of shares moves to a new level, as indexes of the first value after each.

    The runs between them explain the counts best (binomial likelihood), where every further
    cut must gain ``penalty`` times the logarithm of the series' length. Of equally good
    answers the one with fewer cuts is taken, and then the one with earlier cuts.
    """
    size = len(totals)
    n_before, k_before = [0], [0]
    for n, k in zip(totals, events, strict=True):
        n_before.append(n_before[-1] + n)
        k_before.append(k_before[-1] + k)

    def cost(a: int, b: int) -> float:
        n, k = n_before[b] - n_before[a], k_before[b] - k_before[a]
        return -2 * sum(x * math.log(x / n) for x in (k, n - k) if x)

    best: list[tuple[float, list[int]]] = [(0.0, [])]
    for b in range(1, size + 1):
        choice = (cost(0, b), [])
        for a in range(1, b):
            total, cuts = best[a][0] + cost(a, b) + penalty * math.log(size), [*best[a][1], a]
            if total < choice[0] - 1e-9 or (total <= choice[0] + 1e-9 and (len(cuts), cuts) < (len(choice[1]), choice[1])):
                choice = (total, cuts)
        best.append(choice)
    return best[size][1]


def share_shifts(rows: DataFrame, by: str = "State", time: str = "month_start", event: str = "high_risk") -> DataFrame:
    """``by, month, share_before, share_after`` for each month in which a group's share of events moves to a new level.

    Months without rows are skipped. Rows are counted by group and month first, so a group's
    series has one short row per month.
    """
    months = rows.groupBy(by, time).agg(F.count(F.lit(1)).alias("n"), F.sum(event).alias("k"))

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(time)
        n, k = series["n"].tolist(), series["k"].tolist()
        cuts = [0, *level_shifts(n, k), len(n)]
        share = [sum(k[a:b]) / sum(n[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pd.DataFrame({by: series[by].iloc[0], "month": pd.Series(series[time].iloc[cuts[1:-1]].tolist(), dtype=object), "share_before": share[:-1], "share_after": share[1:]})

    return months.groupBy(by).applyInPandas(shifts, f"{by} string, month date, share_before double, share_after double")
