"""Data-quality reports and validation of the raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.functions import passengers_sum
from paxflow.functions.numbers import whole_value
from paxflow.operators.cleaning import parsed_numbers
from paxflow.operators.current import version_order
from paxflow.operators.traffic import by_role, non_null, safe_ratio
from paxflow.schemas import CLEAN_COLUMNS, RAW_TEXT_COLUMNS, ROUTE_MONTH_KEY

CODE_PATTERN = r"\A[A-Z0-9]{3}\z"


def row_problems(raw: DataFrame, first_year: int = 1990, last_year: int = 2024) -> DataFrame:
    """``raw`` plus ``reasons``: the sorted, distinct checks a row fails.

    Numbers are read by the same rule as the cleaning step, each text column
    once, in a projection of its own.
    """
    parsed = parsed_numbers(raw, ("year", "month", "scheduled", "charter", "total"))
    year = whole_value(F.col("__d_year"), "int")
    month = whole_value(F.col("__d_month"), "int")
    s, c, t = [whole_value(F.col(f"__d_{x}")) for x in ("scheduled", "charter", "total")]
    typed = parsed.select(*raw.columns, year.alias("__y"), month.alias("__m"),
                          s.alias("__s"), c.alias("__c"), t.alias("__t"))
    y, m, s, c, t = [F.col(x) for x in ("__y", "__m", "__s", "__c", "__t")]
    bad_count = F.lit(False)
    for v in (s, c, t):
        bad_count = bad_count | v.isNull() | (v < 0)

    def bad_code(col):
        return ~F.coalesce(F.col(col).rlike(CODE_PATTERN), F.lit(False))

    checks = [
        ("bad_year", y.isNull() | ~y.between(first_year, last_year)),
        ("bad_month", m.isNull() | ~m.between(1, 12)),
        ("bad_count", bad_count),
        ("bad_code", bad_code("usg_apt") | bad_code("fg_apt")),
        ("bad_group", ~F.coalesce(F.col("carriergroup").isin("0", "1"), F.lit(False))),
        ("total_mismatch", s.isNotNull() & c.isNotNull() & t.isNotNull() & (s + c != t)),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return typed.select(*raw.columns,
                        F.array_sort(F.array_distinct(F.array_compact(flags))).alias("reasons"))


def validate(raw: DataFrame) -> DataFrame:
    """Raw rows plus their ``reasons``; an empty array means the row passes."""
    return row_problems(raw)


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """Raw rows failing any check, each with its reasons; repeats kept."""
    return validate(raw).where(F.size("reasons") > 0)


def passing_rows(raw: DataFrame) -> DataFrame:
    """Raw rows passing every check, columns unchanged."""
    return validate(raw).where(F.size("reasons") == 0).select(*raw.columns)


def duplicate_extract_rows(raw: DataFrame) -> DataFrame:
    """Exact repeated records per year text; nulls compare equal."""
    cols = RAW_TEXT_COLUMNS + ["loaded_at"]
    # Rows meet before they are counted: a task that counts a whole split of the table first
    # holds nearly all its rows, since few of them repeat.
    distinct = raw.repartition(*cols).groupBy(*cols).count()
    out = distinct.groupBy("year").agg(F.sum("count").alias("rows"),
                                       F.count(F.lit(1)).alias("distinct_rows"))
    return out.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def total_mismatch_report(clean: DataFrame) -> DataFrame:
    """Per year: rows, rows with all three counts, and those where
    scheduled + charter differs from total, with the summed absolute gap."""
    s, c, t = F.col("scheduled"), F.col("charter"), F.col("total")
    checked = s.isNotNull() & c.isNotNull() & t.isNotNull()
    gap = F.abs(s + c - t)
    out = non_null(clean, ["year"]).groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(checked).alias("checked"),
        F.count_if(checked & (gap != 0)).alias("mismatched"),
        F.coalesce(F.sum(F.when(checked, gap)), F.lit(0).cast("bigint")).alias("abs_diff"))
    return out


def restatement_report(clean: DataFrame) -> DataFrame:
    """Route-months reported with two or more distinct rows, and how totals changed."""
    key = ROUTE_MONTH_KEY
    rest = [c for c in CLEAN_COLUMNS if c not in key]
    versions = non_null(clean, key).select(*CLEAN_COLUMNS).distinct()
    order = version_order(rest)
    out = versions.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"), F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"), F.min("total").alias("min_total"),
        F.max("total").alias("max_total"), F.max(F.struct(*order)).alias("w"))
    return (out.where(F.col("versions") >= 2)
            .select(*key, "versions", "first_loaded", "last_loaded", "min_total",
                    "max_total", F.col("w.total").alias("current_total")))


def late_arrivals(clean: DataFrame, max_lag_days: int = 400) -> DataFrame:
    """Per data year: rows landing more than ``max_lag_days`` after their month."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("data_dte"))
    rows = clean.where(F.col("data_dte").isNotNull()).withColumn("lag_days", lag)
    out = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > max_lag_days).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days_seen"))
    return out.select("year", "rows", "late_rows",
                      safe_ratio(F.col("late_rows"), F.col("rows")).alias("late_share"),
                      "max_lag_days_seen")


def unmatched_airport_codes(clean: DataFrame, gateways: DataFrame) -> DataFrame:
    """Corrected codes matching no airport, per role, with their traffic."""
    per_code = (non_null(by_role(clean, ["year"]), ["airport"])
                .groupBy("role", F.col("airport").alias("code"))
                .agg(F.count(F.lit(1)).alias("rows"), passengers_sum().alias("passengers"),
                     F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    known = gateways.select("iata_code").where(F.col("iata_code").isNotNull()).distinct()
    return per_code.join(known, per_code["code"] == known["iata_code"], "left_anti")


def code_fact_rows(clean: DataFrame) -> DataFrame:
    """``(code, fact_rows)``: facts naming a code at either end, counted per end."""
    return (non_null(by_role(clean), ["airport"]).groupBy(F.col("airport").alias("code"))
            .agg(F.count(F.lit(1)).alias("fact_rows")))


def duplicate_iata_codes(gateways: DataFrame, clean: DataFrame) -> DataFrame:
    """IATA codes carried by several airports and how many fact rows name them."""
    dups = (gateways.where(F.col("iata_code").isNotNull()).groupBy("iata_code")
            .agg(F.count(F.lit(1)).alias("airports"),
                 F.array_sort(F.collect_list("ident")).alias("idents"))
            .where(F.col("airports") >= 2))
    facts = code_fact_rows(clean)
    out = dups.join(facts, dups["iata_code"] == facts["code"], "left")
    return out.select("iata_code", "airports", "idents",
                      F.coalesce("fact_rows", F.lit(0).cast("bigint")).alias("fact_rows"))


def carrier_code_conflicts(clean: DataFrame) -> DataFrame:
    """Carrier codes used by two or more carrier ids, with their traffic span.

    Rows are first reduced to one per (code, id), so the id list of a code is
    built from distinct ids only.
    """
    per_id = (non_null(clean, ["carrier", "airlineid"]).groupBy("carrier", "airlineid")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("total").alias("passengers"),
                   F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    out = per_id.groupBy("carrier").agg(
        F.array_sort(F.collect_list("airlineid")).alias("airline_ids"),
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum("passengers"), F.lit(0).cast("bigint")).alias("passengers"),
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))
    return out.where(F.size("airline_ids") >= 2)

