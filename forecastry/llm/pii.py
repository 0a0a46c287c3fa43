"""Personal data by candidate gradient boosting.

High-recall generators propose spans, which may overlap: strict formats, and
loose ones such as keys after a word like "token" or phone numbers without a
country code.  Boosted trees on features of format and context score each
candidate, and a threshold calibrated on the candidates' own labels selects the
spans to redact.  Everything runs as column expressions; the trees are fitted
on counts of distinct feature rows, whose number the features bound.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged

#: Strict formats, in report order.  A lookbehind or \\G starts each search at
#: the beginning of a run, and possessive loops never retry, so that long runs
#: of one kind of character take linear time; matches are the plain patterns'.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose formats, which only the trees can select.
LOOSE = {
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+",
    "local_phone": r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "id_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Words before a candidate that speak for it.
CUES = r"(?i)(token|key|secret|password|passwd|pwd|auth|phone|tel|call|fax|mobile|ssn|social security|card|mail)[\"'\s:=#.]*$"
CONTEXT = 24
FEATURES = ["strict", "secret", "digits", "mixed", "hex", "separated", "cue", "quoted", "long"]


def places(text: Column, pattern: str) -> Column:
    """All leftmost matches of ``pattern`` with their starts, as ``array<struct<start, value>>``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    step = F.aggregate(
        F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string>>").alias("out")),
        lambda s, m: F.struct((s["at"] + m["gap"] + F.length(m["value"])).alias("at"), F.concat(
            s["out"], F.array(F.struct((s["at"] + m["gap"]).alias("start"), m["value"].alias("value")))).alias("out")),
        lambda s: s["out"])
    return F.when(text.rlike(pattern), step).otherwise(F.array().cast("array<struct<start:int,value:string>>"))


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":  # parts of any length, with or without leading zeros
        return ~value.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def candidates(docs: DataFrame) -> DataFrame:
    """Rows ``(doc_id, kind, start, end, strict, ...features)`` of everything proposed."""
    text = F.col("text")

    def proposed(kind: str, pattern: str) -> Column:
        return F.transform(places(text, pattern), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["value"].alias("value"),
            F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
            .alias("before")))

    found = [proposed(kind, pattern) for kind, pattern in {**STRICT, **LOOSE}.items()]
    rows = (docs.where(text.rlike("[0-9@]|[A-Za-z0-9_+/=-]{20}")).select("doc_id", F.explode(F.concat(*found)).alias("c"))
            .select("doc_id", "c.*"))
    value, strict = F.col("value"), F.lit(False)
    for kind in STRICT:
        strict = F.when(F.col("kind") == kind, is_valid(kind, value)).otherwise(strict)
    share = F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value)
    features = {
        "strict": strict, "secret": F.col("kind") == "secret", "digits": share > 0.7,
        "mixed": value.rlike("[0-9]") & value.rlike("[A-Za-z]"), "hex": value.rlike("^[0-9a-f]{32,}$"),
        "separated": value.rlike(r"[\x20().-]"), "cue": F.col("before").rlike(CUES),
        "quoted": F.col("before").rlike("[\"'=:]\\s*$"), "long": F.length(value) >= 32,
    }
    return rows.select("doc_id", "kind", "start", (F.col("start") + F.length(value)).alias("end"),
                       *[v.cast("int").alias(k) for k, v in features.items()])


def weak_labels() -> Column:
    """What the trees learn from: valid strict formats, and loose ones with strong evidence.

    A candidate that fails its format's check is a negative.
    """
    strong = (F.col("kind") == "secret") & (F.col("mixed") == 1) & ((F.col("hex") == 1) | (F.col("cue") == 1))
    number = F.col("kind").isin("local_phone", "id_number") & (F.col("cue") == 1)
    return ((F.col("strict") == 1) | strong | number).cast("int")


def fit_trees(counts: pd.DataFrame, rounds: int = 30, rate: float = 0.4) -> tuple[float, list[tuple[int, int, list[float]]]]:
    """Gradient boosting of two-level trees on binary features.

    ``counts`` has the features, ``label`` and the number ``n`` of candidates.
    A tree is ``(first feature, second feature, four leaf values)``.
    """
    x, y, n = counts[FEATURES].to_numpy(int), counts["label"].to_numpy(float), counts["n"].to_numpy(float)
    mean = (n @ y + 1) / (n.sum() + 2)
    base = math.log(mean / (1 - mean))
    score, trees = np.full(len(y), base), []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        best = None
        for i in range(len(FEATURES)):
            for j in range(i + 1, len(FEATURES)):
                leaf = 2 * x[:, i] + x[:, j]
                g = np.bincount(leaf, n * (y - p), 4)
                h = np.bincount(leaf, n * p * (1 - p), 4) + 1
                gain = (g * g / h).sum()
                if best is None or gain > best[0] + 1e-12:
                    best = (gain, i, j, rate * np.clip(g / h, -4, 4), leaf)
        _, i, j, values, leaf = best
        score = score + values[leaf]
        trees.append((i, j, values.tolist()))
    return base, trees


def tree_score(model: tuple[float, list]) -> Column:
    """The trees' probability as a column expression over the features."""
    base, trees = model
    total = F.lit(base)
    for i, j, values in trees:
        leaf = 2 * F.col(FEATURES[i]) + F.col(FEATURES[j])
        total = total + F.element_at(F.array(*map(F.lit, values)), leaf + 1)
    return 1 / (1 + F.exp(-total))


def threshold(counts: pd.DataFrame, scores: np.ndarray, precision: float) -> float:
    """The lowest score from which the share of true candidates is ``precision`` or more."""
    order = np.argsort(-scores, kind="stable")
    n = counts["n"].to_numpy(float)[order]
    right = np.cumsum(n * counts["label"].to_numpy(float)[order]) / np.cumsum(n)
    last = np.r_[scores[order][1:] < scores[order][:-1], True]  # equal scores are taken together
    good = np.flatnonzero((right >= precision) & last)
    return float(scores[order][good[-1]]) if len(good) else 1.1


def find_personal_data(docs: DataFrame, precision: float = 0.98) -> DataFrame:
    """Rows ``(doc_id, kind, start, end, strict)`` of the spans to redact.

    ``start`` and ``end`` count code points from 0, end exclusive.  Valid
    strict formats are always among them; ``strict`` tells them from those that
    only the trees selected.  Spans of different kinds may overlap.  Null and
    empty texts have none; rows that repeat are searched each.
    """
    found = staged(candidates(docs.select("doc_id", "text")), "personal_data")
    counts = found.groupBy(*FEATURES, weak_labels().alias("label")).agg(F.count("*").alias("n")).toPandas()
    if not len(counts):
        return found.select("doc_id", "kind", "start", "end", F.lit(True).alias("strict"))
    counts = counts.sort_values([*FEATURES, "label"]).reset_index(drop=True)
    model = fit_trees(counts)
    x, total = counts[FEATURES].to_numpy(int), np.full(len(counts), model[0])
    for i, j, values in model[1]:
        total = total + np.array(values)[2 * x[:, i] + x[:, j]]
    least = threshold(counts, 1 / (1 + np.exp(-total)), precision)
    chosen = (F.col("strict") == 1) | ~F.col("kind").isin(*STRICT) & (tree_score(model) >= least - 1e-9)
    return found.where(chosen).select("doc_id", "kind", "start", "end", (F.col("strict") == 1).alias("strict"))


def span_report(docs: DataFrame) -> DataFrame:
    """Counts and digests of personal data, one row per row of ``docs``.

    ``doc_id`` is unique.  ``spans`` lists ``kind:start:end``, strict kinds in
    their order first, then by start.
    """
    kinds = list(STRICT) + list(LOOSE)
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).cast("int")
    spans = find_personal_data(docs).groupBy(F.col("doc_id").alias("__doc")).agg(F.array_sort(F.collect_list(
        F.struct(order.alias("order"), "start", "end", "kind", "strict"))).alias("spans"))
    every = F.coalesce("spans", F.array().cast("array<struct<order:int,start:int,end:int,kind:string,strict:boolean>>"))
    base = F.filter(every, lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def text(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return (docs.select("doc_id").join(spans, F.col("doc_id") == F.col("__doc"), "left").select(
        "doc_id", *map(count, STRICT),
        F.sha2(text(base), 256).alias("base_sha256"), text(every).alias("spans")))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each found span replaced by its kind in brackets, and ``spans_redacted``.

    Overlapping spans are replaced together, under the kind of the first.  All
    rows and other columns stay; a null text stays null.
    """
    spans = find_personal_data(docs).groupBy(F.col("doc_id").alias("__doc")).agg(F.array_sort(F.collect_set(
        F.struct("start", (-F.col("end")).alias("back"), "kind"))).alias("__spans"))
    text = F.col("text")
    rewritten = F.aggregate(
        "__spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda s, m: F.when(m["start"] < s["at"], F.struct(s["out"].alias("out"), F.greatest(s["at"], -m["back"]).alias("at")))
        .otherwise(F.struct(F.concat(s["out"], F.substring(text, s["at"] + 1, m["start"] - s["at"]), F.lit("["),
                                     m["kind"], F.lit("]")).alias("out"), (-m["back"]).alias("at"))),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    none = F.col("__spans").isNull()
    return (docs.join(spans, F.col("doc_id") == F.col("__doc"), "left")
            .withColumns({"text": F.when(none, text).otherwise(rewritten),
                          "spans_redacted": F.when(none, 0).otherwise(F.size("__spans"))}).drop("__doc", "__spans"))
