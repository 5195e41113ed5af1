"""How strongly factors are associated with an outcome: Pearson's chi-squared and Cramér's V."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.schema import ROAD_FLAGS, TIME_FLAGS

SEVERITY_FACTORS = ("hour", "day_of_week", "month", "year", *TIME_FLAGS, "weather_group", "State", *ROAD_FLAGS)


def factor_association(rows: DataFrame, factors: Sequence[str] = SEVERITY_FACTORS, outcome: str = "Severity") -> DataFrame:
    """``factor, n, n_values, chi2, cramers_v`` for each factor column.

    Rows where a factor is null are left out for that factor; a null outcome is a value of its
    own. The table of factor value by outcome is counted in one scan, and everything after it
    works on those counts. ``chi2`` and ``cramers_v`` are null where the factor or the outcome
    has a single value. A factor without any value keeps its row, with ``n`` 0.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("value")) for f in factors]))
    cells = rows.select(F.col(outcome).alias("outcome"), pairs.alias("f")).where("f.value is not null").groupBy("f.factor", "f.value", "outcome").agg(F.count(F.lit(1)).alias("o"))

    by_value = cells.groupBy("factor", "value").agg(F.sum("o").alias("row_n"), F.collect_list(F.struct("outcome", "o")).alias("cells"))
    by_outcome = cells.groupBy("factor", "outcome").agg(F.sum("o").alias("column_n"))
    totals = by_outcome.groupBy("factor").agg(F.sum("column_n").alias("n"), F.count(F.lit(1)).alias("n_outcomes"))

    # chi2 = n * (sum of o^2 / (row total * column total) - 1), which needs no cell that never occurs.
    parts = by_value.select("factor", "row_n", F.explode("cells").alias("c")).select("factor", "row_n", "c.*").alias("p")
    same = (F.col("p.factor") == F.col("q.factor")) & F.col("p.outcome").eqNullSafe(F.col("q.outcome"))
    share = F.col("o").cast("double") * F.col("o") / (F.col("row_n").cast("double") * F.col("column_n"))
    sums = parts.join(by_outcome.alias("q"), same).groupBy("p.factor").agg(F.sum(share).alias("share"))
    values = by_value.groupBy("factor").agg(F.count(F.lit(1)).alias("n_values"))

    k = F.least("n_values", "n_outcomes")
    chi2 = F.when(k >= 2, F.greatest(F.col("n") * (F.col("share") - 1), F.lit(0.0)))
    every = rows.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    found = totals.join(values, "factor").join(sums, "factor")
    return every.join(found, "factor", "left").select(
        "factor",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        chi2.alias("chi2"),
        F.when(k >= 2, F.least(F.sqrt(chi2 / (F.col("n") * (k - 1))), F.lit(1.0))).alias("cramers_v"),
    )
