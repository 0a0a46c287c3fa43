"""Merkle fingerprints of documents.

A text is cut into paragraphs and sentences, long ones into stretches, so that
an insertion changes no leaf beyond its sentence.  Their hashes are the leaves of a tree, a run of leaves forms a section, and the root covers all
sections.  Equal roots mean equal texts, and where roots differ, the sections
and leaves that differ locate the edit.  All of this is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

#: A sentence with the blanks and line break after it, or a stretch where none ends within 50 characters.
#: What follows a repeat never matches within it, so repeats are possessive and nothing is tried again.
LEAF = r"[^\n.!?。！？]{0,50}+[.!?。！？]++[ \t]*+\n?|[^\n.!?。！？]{1,50}+\n?|\n"
SECTION = 16
DIGITS = 8


def fingerprint(text: Column) -> Column:
    """``root/sections/leaves`` of a text, in hexadecimal.

    The root has 64 digits; sections and leaves have the first 8 of their
    SHA-256 each.  A null text is taken for an empty one, which has no leaves.
    """
    leaves = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LEAF), F.lit(0)), lambda p: F.sha2(p, 256))
    tree = F.transform(F.array(leaves), lambda own: F.struct(own.alias("leaves"), F.transform(
        F.sequence(F.lit(0), F.floor((F.size(own) - 1) / SECTION).cast("int")),
        lambda i: F.sha2(F.array_join(F.slice(own, i * SECTION + 1, SECTION), ""), 256)).alias("sections")))
    return F.transform(tree, lambda t: F.concat_ws(
        "/", F.sha2(F.array_join(t["sections"], ""), 256),
        F.array_join(F.transform(t["sections"], lambda s: F.substring(s, 1, DIGITS)), ""),
        F.array_join(F.transform(t["leaves"], lambda s: F.substring(s, 1, DIGITS)), "")))[0]


def branches(print_: Column, level: int) -> Column:
    """Hashes of a fingerprint's sections (level 1) or leaves (level 2), in order."""
    return F.regexp_extract_all(F.split_part(print_, F.lit("/"), F.lit(level + 1)), F.lit(f".{{{DIGITS}}}"), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct leaves that two fingerprints have in common, 1 for equal roots."""
    x, y = F.array_distinct(branches(a, 2)), F.array_distinct(branches(b, 2))
    shared = 2 * F.size(F.array_intersect(x, y)) / F.greatest(F.size(x) + F.size(y), F.lit(1))
    return F.when(F.split_part(a, F.lit("/"), F.lit(1)) == F.split_part(b, F.lit("/"), F.lit(1)), 1.0).otherwise(shared)


def changed_leaves(a: Column, b: Column) -> Column:
    """Positions (from 0) of the leaves of ``b`` that ``a`` lacks: where the edit is."""
    own = F.array_distinct(branches(a, 2))
    return F.filter(F.transform(branches(b, 2), lambda h, i: F.when(~F.array_contains(own, h), i)),
                    lambda i: i.isNotNull())


def next_keys(keys: DataFrame, width: int = 1000) -> DataFrame:
    """Rows ``(key, next)`` in ascending order of the distinct long ``key``; null after the last.

    Keys are windowed within ranges of ``width`` keys.  The ranges' own order
    comes from the same step on their numbers, so no task sees all keys.
    """
    span = keys.agg(F.max("key") - F.min("key")).first()[0]
    if span is None or 0 <= span < width:
        return keys.select("key", F.lead("key").over(Window.orderBy("key")).alias("next"))
    ranged = staged(keys.withColumn("range", F.expr(f"key div {width}")), "key_ranges")
    inner = F.lead("key").over(Window.partitionBy("range").orderBy("key"))
    heads = ranged.groupBy("range").agg(F.min("key").alias("head"))
    order = next_keys(heads.select(F.col("range").alias("key")), width)
    after = (order.join(heads.select(F.col("range").alias("next"), "head"), "next")
             .select(F.col("key").alias("range"), "head"))
    return (ranged.withColumn("next", inner).join(after, "range", "left")
            .select("key", F.coalesce("next", "head").alias("next")))


def with_next_text(docs: DataFrame, width: int = 500) -> DataFrame:
    """Add ``next_text``, the text of the next document by ``doc_id``; the first follows the last.

    Documents are windowed within ranges of ``width`` ids, so texts are
    shuffled once and no range holds many more rows.  ``doc_id`` is unique;
    rows without one have no place in the order and are left out.
    """
    ranged = docs.select("doc_id", "text", F.expr(f"doc_id div {width}").alias("range")).where("range is not null")
    order = Window.partitionBy("range").orderBy("doc_id")
    framed = ranged.withColumns({"next_text": F.lead("text").over(order), "nth": F.row_number().over(order),
                                 "last": F.lead("doc_id").over(order).isNull()})
    inner = framed.where("not last").select("doc_id", "text", "next_text")
    ranges = staged(docs.where("doc_id is not null").select(F.expr(f"doc_id div {width}").alias("key")).distinct(), "ranges")
    first = ranges.agg(F.min("key")).first()[0]
    after = staged(next_keys(ranges).select(F.col("key").alias("range"), F.coalesce("next", F.lit(first)).alias("following")),
                   "range_order")
    heads = framed.where("nth = 1").select(F.col("range").alias("following"), F.col("text").alias("next_text"))
    tails = framed.where("last").select("doc_id", "text", "range").join(after, "range").join(heads, "following")
    return inner.unionByName(tails.select("doc_id", "text", "next_text"))


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited text, and how near they are.

    The edited text has its last half replaced by as much of the next
    document's beginning.  Null texts are empty; other columns are ignored.
    """
    texts = with_next_text(docs.selectExpr("doc_id", "coalesce(text, '') as text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    prints = (texts.select("doc_id", n.cast("long").alias("n_chars"), F.array(F.col("text"), edited, F.col("next_text")).alias("all"))
              .select("doc_id", "n_chars", F.sha2(F.col("all")[1], 256).alias("edited_sha256"),
                      F.transform("all", fingerprint).alias("prints")))
    own, changed, following = (F.col("prints")[i] for i in range(3))
    return prints.select("doc_id", "n_chars", "edited_sha256", own.alias("fingerprint"), changed.alias("edited_fingerprint"),
                         likeness(own, changed).alias("near_edited"), likeness(own, following).alias("near_next"))
