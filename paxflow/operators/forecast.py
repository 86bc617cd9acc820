"""Baseline forecast of monthly passengers and the deviation from it.

For each group and calendar month, passengers ``y`` are fitted against the
year ``x`` by least squares over the grid months before the cutoff, so every
calendar month has its own level and trend. The fit is a single aggregation
(``regr_*``), so it scales with the number of groups, not the number of facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxflow.functions import passengers_sum
from paxflow.operators.traffic import non_null, safe_ratio

PAIR = ["usg_apt", "fg_apt"]


def baseline_forecast(grid: DataFrame, keys: Sequence[str], cutoff: str = "2020-01-01",
                      z: float = 1.96, date_col: str = "data_dte") -> DataFrame:
    """Expected passengers, standard error and plausible range from ``cutoff`` on.

    ``expected = mean(y) + slope * (x - mean(x))`` (null if n < 2);
    ``s2 = max(Syy - slope * Sxy, 0) / (n - 2)`` and
    ``std_error = sqrt(s2 * (1 + 1/n + (x - mean(x))^2 / Sxx))`` (null if n < 3).
    """
    keys = list(keys)
    cut = F.to_date(F.lit(cutoff))
    g = grid.select(*keys, date_col, F.year(date_col).cast("double").alias("x"),
                    F.month(date_col).alias("cal"), F.col("passengers").cast("double").alias("y"))
    fit = (g.where(F.col(date_col) < cut).groupBy(*keys, "cal")
           .agg(F.count("y").alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"),
                F.regr_syy("y", "x").alias("syy")))
    out = g.where(F.col(date_col) >= cut).join(fit, [*keys, "cal"], "left")
    n, dx = F.col("n"), F.col("x") - F.col("mx")
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    expected = F.when(n >= 2, F.col("my") + slope * dx)
    s2 = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0)) / (n - 2)
    se = F.when(n >= 3, F.sqrt(s2 * (1 + 1 / n + dx * dx / F.col("sxx"))))
    out = out.select(*keys, date_col, expected.alias("expected"), se.alias("std_error"))
    return out.select(*keys, date_col, "expected", "std_error",
                      (F.col("expected") - z * F.col("std_error")).alias("lower"),
                      (F.col("expected") + z * F.col("std_error")).alias("upper"))


def forecast_deviation(grid: DataFrame, forecast: DataFrame, keys: Sequence[str],
                       date_col: str = "data_dte") -> DataFrame:
    """Actual against expected from the cutoff on: gap, ratio and cumulative gap."""
    keys = list(keys)
    out = (forecast.select(*keys, date_col, "expected")
           .join(grid.select(*keys, date_col, F.col("passengers").alias("actual")),
                 [*keys, date_col]))
    deviation = F.col("actual") - F.col("expected")
    running = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return out.select(*keys, date_col, "actual", "expected", deviation.alias("deviation"),
                      safe_ratio(F.col("actual"), F.col("expected")).alias("ratio"),
                      F.sum(F.coalesce(deviation, F.lit(0.0))).over(running)
                      .alias("cumulative_gap"))


def recovery_vs_trend(deviation: DataFrame, keys: Sequence[str], span: tuple[int, int],
                      date_col: str = "data_dte") -> DataFrame:
    """Actual passengers over a span as a share of the pre-cutoff trend."""
    keys = list(keys)
    rows = deviation.where(F.year(date_col).between(span[0], span[1]))
    has = F.col("expected").isNotNull()
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("months"), F.sum("actual").alias("actual"),
        F.sum("expected").alias("expected"),
        F.sum(F.when(has, F.col("actual"))).alias("actual_known"),
        F.count_if(has).alias("known"))
    ratio = F.when((F.col("known") > 0) & (F.col("expected") != 0),
                   F.col("actual_known") / F.col("expected"))
    out = agg.withColumn("ratio", ratio)
    status = (F.when(F.col("ratio") >= 1.05, "above").when(F.col("ratio") < 0.95, "below")
              .when(F.col("ratio").isNotNull(), "on_trend"))
    return out.select(*keys, "months", "actual", "expected", "ratio", status.alias("status"))


def pair_months(rows: DataFrame) -> DataFrame:
    """Passengers per airport pair and month. Rows without a code count too, for the last month."""
    return (rows.where(F.col("data_dte").isNotNull()).groupBy(*PAIR, "data_dte")
            .agg(passengers_sum().alias("passengers")))


def pair_series(monthly: DataFrame) -> DataFrame:
    """The ``passengers`` of every pair from its first month to the last month of all, 0 where nothing
    was reported. ``monthly`` is a written table of :func:`pair_months`, which is read repeatedly."""
    known = non_null(monthly, PAIR)
    last = F.lit(monthly.agg(F.max("data_dte")).first()[0]).cast("date")
    months = F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("data_dte")
    return (known.groupBy(*PAIR).agg(F.min("data_dte").alias("first")).select(*PAIR, months)
            .join(known.select(*PAIR, "data_dte", "passengers"), [*PAIR, "data_dte"], "left")
            .withColumn("passengers", F.coalesce("passengers", F.lit(0).cast("bigint"))))


def route_forecast(monthly: DataFrame, cutoff: str = "2020-01-01", z: float = 1.96,
                   span: tuple[int, int] = (2023, 2024)) -> DataFrame:
    """Baseline forecast of every airport pair, with a flag for pairs that lag.

    For the series, see :func:`pair_series`. ``lagging`` compares the sums over the years of ``span``: true below 95% of
    the expected passengers. It is null without an expected month, or if the pair carried
    nobody in the year before the cutoff.
    """
    pair, grid = PAIR, pair_series(monthly)
    cut = F.to_date(F.lit(cutoff))
    expected = baseline_forecast(grid, pair, cutoff, z)
    rows = expected.join(grid.withColumnRenamed("passengers", "actual"), [*pair, "data_dte"])
    judged = F.year("data_dte").between(*span) & F.col("expected").isNotNull()
    sums = rows.groupBy(*pair).agg(F.sum(F.when(judged, F.col("actual"))).alias("seen"),
                                   F.sum(F.when(judged, F.col("expected"))).alias("due"))
    served = (grid.where((F.col("data_dte") < cut) & (F.col("data_dte") >= F.add_months(cut, -12)))
              .groupBy(*pair).agg(F.sum("passengers").alias("served")))
    flags = sums.join(served, pair, "left").select(
        *pair, F.when(F.col("served") > 0, F.col("seen") < 0.95 * F.col("due")).alias("lagging"))
    return rows.join(flags, pair, "left").select(
        *pair, "data_dte", "actual", "expected", "std_error", "lower", "upper", "lagging")


def forecast_accuracy(series: DataFrame, keys: Sequence[str], test_years: Sequence[int],
                      date_col: str = "data_dte") -> DataFrame:
    """How well past years would have been forecast a year ahead, per test year and method.

    ``trend`` is the expectation of :func:`baseline_forecast` with the first of January as cutoff;
    ``last_year`` repeats the same month of the year before. Running sums over the earlier years of
    each group and calendar month hold all that the trend needs, so one pass over ``series``
    (gapless, with ``passengers``) forecasts every test year. The sums are whole numbers and thus exact.
    Months count where both methods have a forecast.
    """
    x, y = F.col("x"), F.col("passengers")
    earlier = Window.partitionBy(*keys, "cal").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    rows = series.select(*keys, F.month(date_col).alias("cal"), (F.year(date_col) - 2000).cast("bigint").alias("x"), y)
    sums = {"n": F.count(y), "sx": F.sum(x), "sy": F.sum(y), "sxx": F.sum(x * x), "sxy": F.sum(x * y), "last_year": F.last(y)}
    known = rows.select("x", y, *[c.over(earlier).alias(name) for name, c in sums.items()])
    n, sx, sy = (F.col(c) for c in ("n", "sx", "sy"))
    slope = (n * F.col("sxy") - sx * sy) / (n * F.col("sxx") - sx * sx)
    judged = known.where((n >= 2) & x.isin([t - 2000 for t in test_years])).select(
        (x + 2000).cast("int").alias("test_year"), y, (sy / n + slope * (x - sx / n)).alias("trend"),
        F.col("last_year").cast("double").alias("last_year"))
    errors = judged.unpivot(["test_year", "passengers"], ["trend", "last_year"], "method", "forecast").withColumn(
        "error", F.col("forecast") - y)
    return errors.groupBy("test_year", "method").agg(
        F.count(F.lit(1)).alias("months"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        safe_ratio(F.sum(F.abs("error")), F.sum(y)).alias("wape"))
