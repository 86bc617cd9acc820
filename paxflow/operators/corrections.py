"""Ordered airport code corrections.

Rules apply in ``rule_no`` order: a rule fires when the value at its turn equals
its ``old_code`` exactly, and later rules see the rewritten value. So A->B then
B->C sends A to C, while B->C then A->B sends A only to B. The rule table is
resolved once into *chains* (which rules fire for each starting code); the
chains give both the final mapping joined onto the facts and the audit counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.session import materialize


def correction_chains(fixes: DataFrame) -> DataFrame:
    """Every rule that fires when a code starts at a rule's ``old_code``.

    Returns ``(start_code, step, rule_no, old_code, new_code, reason)`` where
    step 1 is the first rule fired. The rules are a short configuration list, so
    all of them fit in one array, and each starting code is folded through it
    in rule order. Nothing runs until the result is used.
    """
    fields = ["rule_no", "old_code", "new_code", "reason"]
    rules = fixes.agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("rules"))
    kinds = {f.name: f.dataType.simpleString() for f in fixes.schema.fields}
    none = F.array().cast("array<struct<" + ",".join(f"{c}:{kinds[c]}" for c in fields) + ">>")

    def turn(state, rule):
        fired = F.struct(rule["new_code"].alias("code"), F.array_append(state["fired"], rule).alias("fired"))
        return F.when(rule["old_code"] == state["code"], fired).otherwise(state)

    start = F.struct(F.col("start_code").alias("code"), none.alias("fired"))
    codes = F.array_distinct(F.array_compact(F.transform("rules", lambda r: r["old_code"])))
    starts = rules.select("rules", F.explode(codes).alias("start_code"))
    fired = starts.select("start_code", F.aggregate("rules", start, turn, lambda s: s["fired"]).alias("fired"))
    return (fired.select("start_code", F.posexplode("fired").alias("step", "rule"))
            .select("start_code", (F.col("step") + 1).alias("step"), "rule.*"))


def correction_mapping(fixes: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """Final code for each rule's ``old_code``: ``(old_code, final_code, rules_fired)``."""
    chains = correction_chains(fixes) if chains is None else chains
    return (chains.groupBy(F.col("start_code").alias("old_code"))
            .agg(F.max_by("new_code", "step").alias("final_code"),
                 F.count(F.lit(1)).cast("int").alias("rules_fired")))


def apply_corrections(df: DataFrame, mapping: DataFrame,
                      columns: Sequence[str] = ("usg_apt", "fg_apt")) -> DataFrame:
    """Rewrite each code column through ``mapping``; other values pass unchanged.

    The mapping has one row per retired code, so Spark broadcasts it and the
    facts are not shuffled. Null codes match nothing and stay null.
    """
    out = df
    for c in columns:
        m = mapping.select(F.col("old_code").alias(f"__old_{c}"),
                         F.col("final_code").alias(f"__new_{c}"))
        out = (out.join(m, out[c] == m[f"__old_{c}"], "left")
               .withColumn(c, F.coalesce(F.col(f"__new_{c}"), F.col(c)))
               .drop(f"__old_{c}", f"__new_{c}"))
    return out


def correction_audit(raw: DataFrame, fixes: DataFrame,
                     columns: Sequence[str] = ("usg_apt", "fg_apt"),
                     chains: DataFrame | None = None) -> DataFrame:
    """Rows each rule rewrote in each code column, with the rule's reason.

    Raw codes are counted per (column, code) first, so only one small row per
    distinct retired code reaches the join with the chains; (rule, column)
    pairs that never fired are absent.
    """
    chains = correction_chains(fixes) if chains is None else chains
    starts = chains.select("start_code").distinct()
    stack = ", ".join(f"'{c}', {c}" for c in columns)
    codes = raw.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, code)")
    counted = (codes.join(starts, codes["code"] == starts["start_code"], "left_semi")
               .groupBy("column_name", "code").count())
    return (counted.join(chains, counted["code"] == chains["start_code"])
            .groupBy("rule_no", "column_name", "old_code", "new_code", "reason")
            .agg(F.sum("count").alias("rows"))
            .select(F.col("rule_no").cast("int"), "column_name", "old_code",
                    "new_code", "reason", "rows"))


def correction_candidates(clean: DataFrame, gateways: DataFrame) -> DataFrame:
    """Corrections that the rules still lack: codes under which an airport id was reported
    besides the one it has now.

    The code now is the one most rows of the id's last year have (ties: the smallest). Each
    candidate tells how many rows it would rewrite, how many rows of other ids have the same
    code and would be rewritten too, and whether the airport reference knows the old code.
    The facts are first reduced to one row per id, code and year.
    """
    ends = F.array(*[F.struct(F.col(f"{role}_apt_id").alias("airport_id"), F.col(f"{role}_apt").alias("old_code"))
                     for role in ("usg", "fg")])
    entries = clean.select("year", "total", F.inline(ends)).where(
        "airport_id is not null and old_code is not null and year is not null")
    yearly = materialize(entries.groupBy("airport_id", "old_code", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("total")), "airport-code-years")
    now = yearly.groupBy("airport_id").agg(
        F.min(F.struct(-F.col("year"), -F.col("n"), F.col("old_code").alias("code"))).getField("code").alias("new_code"))
    every = yearly.groupBy("old_code").agg(F.sum("n").alias("all_rows"))
    known = gateways.where("iata_code is not null").select(F.col("iata_code").alias("old_code"), F.lit(True).alias("known")).distinct()
    found = yearly.groupBy("airport_id", "old_code").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum("total"), F.lit(0)).alias("passengers"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return (found.join(now, "airport_id").where("old_code != new_code").join(every, "old_code").join(known, "old_code", "left")
            .select("airport_id", "old_code", "new_code", "rows", "passengers", "first_year", "last_year",
                    (F.col("all_rows") - F.col("rows")).alias("other_rows"), F.coalesce("known", F.lit(False)).alias("known")))
