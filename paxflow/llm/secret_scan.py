"""Credentials in texts, found with column expressions only.

Named assignments, access keys and long hexadecimal strings are matched by
pattern. Other strings of key-like characters are candidates: a window slides over
each one, the counts of the characters inside it are updated by the one that
enters and the one that leaves, and the highest Shannon entropy of any window
decides. Known harmless shapes are then let off.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
KINDS = ("assign", "access", "hex", "mixed", "digits")
# Letters of one case with digits, as in base32; hexadecimal strings are no part of it.
ONE_CASE = r"^(?=.*[G-Zg-z])([A-Z0-9]+|[a-z0-9]+)=*$"
# Candidate class: pattern, then window length and least entropy in bits per character,
# in general and for strings of one case. Shorter strings than the first window have the
# next. About one random key in a hundred stays below these limits.
CLASSES = {
    "mixed": (r"[A-Za-z0-9+/_=-]{16,}", ((24, 3.9, 3.5), (16, 3.3, 3.05))),
    "digits": (r"[0-9A-F]{24,}", ((24, 3.2, 3.2),)),
}
# Short strings made of words, numbers and short codes, such as names in programs and paths.
ORDINARY = (r"^([-_/=+]*([A-Z]?[a-z]{3,}([0-9]{1,4}(?![a-z]))?|[A-Z]{3,}([0-9]{1,4}(?![A-Z]([^a-z]|$)))?"
            r"|(?<![A-Za-z0-9])([A-Za-z]{0,2}[0-9]+[A-Za-z]{0,2}|[A-Za-z]{1,2})(?![a-z0-9])"
            r"|[A-Z][a-z][0-9]?(?![a-z0-9])))+[-_/=+]*$")
# Identifiers, sample values and plain words that are no credentials.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
           r"|(?i:example|sample|placeholder|changeme|dummy|0123456789|abcdefghij)"
           r"|^[^0-9]*$|^[^A-Za-z]*$|^[a-z]+([-_/=+][a-z]+)*[0-9]{0,4}$")

SPANS = "array<struct<start: int, rank: int, end: int, word: string>>"
BLOCK = 256               # matches of a text that are handled together


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items; an empty one gives one empty block."""
    return once(items, lambda every: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(every) - 1, F.lit(0)) / BLOCK).cast("int")),
        lambda i: F.slice(every, i * BLOCK + 1, BLOCK)))


def matches(text: Column, pattern: str, rank: int, size_of: int = 0) -> Column:
    """Spans of all leftmost matches of a pattern, in code points, with the matched ``word``.

    The text is split at the matches, and the lengths of the parts and of the
    matches are added up. With ``size_of``, that group must have 6 characters. Each
    step copies the spans so far, so they are collected block by block: the time
    stays in proportion to the number of matches.
    """
    none = F.array().cast(SPANS)
    parts = F.transform(F.split(text, pattern), F.char_length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(size_of)), F.char_length)

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["part"]
        end = begin + F.coalesce(F.char_length(x["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), x["found"].alias("word"))
        good = x["size"] >= 6
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["at"].alias("at"), none.alias("spans"))
        return once(F.aggregate(block, start, step), lambda new: F.struct(
            new["at"].alias("at"), F.array_append(state["done"], new["spans"]).alias("done")))

    zipped = F.arrays_zip(parts.alias("part"), found.alias("found"), sizes.alias("size"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("done"))
    return F.when(text.rlike(pattern), F.aggregate(in_blocks(zipped), start, add_block, lambda s: F.flatten(s["done"]))
                  ).otherwise(none)


def highest_entropy(word: Column, window: int) -> Column:
    """The highest Shannon entropy of any window of an ASCII string, in bits per
    character, from counts that are updated as the window moves on."""
    codes = F.transform(F.split(word, ""), F.ascii)
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def step(state: Column, x: Column) -> Column:
        into, out = x["into"], x["out"]
        gone = F.when(out.isNull(), 0.0).otherwise(
            F.get(weight, F.get(state["counts"], out) - 1) - F.get(weight, F.get(state["counts"], out)))
        left = F.get(state["counts"], into) - F.when(into == out, 1).otherwise(0)
        total = state["sum"] + gone + F.get(weight, left + 1) - F.get(weight, left)
        counts = F.transform(state["counts"], lambda n, k: n + F.when(k == into, 1).otherwise(0)
                             - F.when(k == out, 1).otherwise(0))
        entropy = F.when(x["full"], math.log2(window) - total / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(state["best"], entropy).alias("best"))

    steps = F.transform(codes, lambda c, i: F.struct(
        c.alias("into"), F.when(i >= window, F.get(codes, i - window)).alias("out"), (i >= window - 1).alias("full")))
    return F.aggregate(steps, start, step, lambda s: s["best"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find credentials in every whole text.

    Returns ``doc_id`` and ``spans``, an array of structs ``kind``, ``start``, ``end``
    (code points, end exclusive) ordered by start, then kind: ``assign`` (a value of 6
    or more characters given to a name such as ``password``), ``access`` (``AKIA`` and
    16 or more capitals and digits), ``hex`` (24 or more lower-case hexadecimal
    digits), and high-entropy strings as ``mixed`` or ``digits`` where none of the
    first three overlaps. Null and empty texts have no spans; repeated rows give
    repeated results; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    base = F.concat(matches(F.col("text"), ASSIGNED, 0, size_of=2),
                    matches(F.col("text"), "AKIA[A-Z0-9]{16,}", 1),
                    matches(F.col("text"), "[0-9a-f]{24,}", 2))
    # Blocks of spans with their bounds: a candidate looks into the few that it may touch.
    near = F.transform(in_blocks(F.array_sort(base)), lambda block: F.struct(
        F.get(block, 0)["start"].alias("start"), F.array_max(F.transform(block, lambda b: b["end"])).alias("end"),
        block.alias("spans")))
    rows = rows.withColumn("near", near)

    def secret(limits: tuple[tuple[int, float, float], ...]) -> Callable[[Column], Column]:
        def judge(s: Column) -> Column:
            def touches(b: Column) -> Column:
                return (b["start"] < s["end"]) & (s["start"] < b["end"])

            word = s["word"]
            apart = ~F.exists("near", lambda block: touches(block) & F.exists(block["spans"], touches))
            high = F.lit(False)
            for window, least, least_one_case in reversed(limits):
                enough = highest_entropy(word, window) >= F.when(word.rlike(ONE_CASE), least_one_case).otherwise(least)
                high = F.when(s["end"] - s["start"] >= window, enough if window >= 24 else ~word.rlike(ORDINARY) & enough
                              ).otherwise(high)
            return apart & ~word.rlike(ALLOWED) & high
        return judge

    added = []
    for kind, (pattern, limits) in CLASSES.items():
        rows = rows.withColumn(kind, matches(F.col("text"), pattern, KINDS.index(kind)))
        added.append(F.filter(kind, secret(limits)))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat(F.flatten(F.transform("near", lambda b: b["spans"])), *added)), lambda s: F.struct(
        F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select("doc_id", spans.alias("spans"))
