"""Removal of boilerplate lines by a log-template tree.

As in log parsing, a line walks a tree of fixed depth: first by its number of
tokens, then by its leading tokens, to a leaf.  Tokens with digits, addresses
and links are variable fields, ``<*>``, from the start, so "Page 3 of 10" and
"Page 4 of 12" meet.  Within a leaf, lines that agree in three quarters of their
tokens merge into a template with ``<*>`` where they differ, as a name or a
month.  A line or template that recurs across documents is boilerplate: its
first occurrence stays, the others go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import nsmallest
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import components, small_or_not, staged
from .ngram_join import word_hashes
from .passages import RELATED_BITS, anchors, repeated_passages, sketches, without_spans

#: What marks a token as a variable field.
VARIABLE = re.compile(r"[0-9@]|://")
MARKS = [*"0123456789@", "://"]

#: Lines of unrelated documents that prove a template.
PROVEN = 5

#: Stands for a token that a template leaves open.
OPEN = word_hashes(["<*>"]).view(np.int64)[0]


def masked(tokens: list[str]) -> list[str]:
    """``tokens`` with ``<*>`` for variable fields.

    A line of nothing but variable fields shares no wording and counts as written.
    """
    line = " ".join(tokens)
    if not any(map(line.__contains__, MARKS)):
        return tokens
    fields = ["<*>" if VARIABLE.search(t) else t for t in tokens]
    return tokens if all(t == "<*>" for t in fields) else fields


def key(tokens: list[str]) -> int:
    return xxhash.xxh3_64_intdigest(f"{len(tokens)}\0{' '.join(tokens)}") - (1 << 63)


def tree_path(tokens: list[str], depth: int = 2) -> tuple[int, int]:
    """64-bit keys of a line and of its leaf: token count and ``depth`` leading tokens."""
    fields = masked(tokens)
    return key(fields), xxhash.xxh3_64_intdigest(f"{len(fields)}\0{' '.join(fields[:depth])}") - (1 << 63)


def line_rows(doc: int, text: str, min_tokens: int) -> list[tuple[int, ...]]:
    """A row ``(doc_id, line, tokens, path, leaf, outline)`` per line that is not blank.

    ``outline`` is the smallest path among the document's other lines, or the
    document's id where there is none.  Copies of a document mostly share it, so
    a line's outlines count unrelated documents.  Lines of fewer than
    ``min_tokens`` recur in too many texts to tell them apart, so they serve as
    outlines only where longer ones are missing.
    """
    lines = [(i, len(t), *tree_path(t)) for i, t in enumerate(map(str.split, text.split("\n"))) if t]
    ranked = nsmallest(2, {(size < min_tokens, path) for _, size, path, _ in lines})
    least, other = ([path for _, path in ranked] + [doc, doc])[:2]
    return [(doc, i, size, path, leaf, other if path == least else least) for i, size, path, leaf in lines]


def marks(docs: DataFrame, min_tokens: int, passage_tokens: int, at_once: int = 20) -> DataFrame:
    """The ``line_rows`` and ``anchors`` of all documents, each with its document's ``sketch``.

    Both come from one pass over the texts; ``line`` is null for anchors and
    ``anchor`` for lines.  Texts are hashed ``at_once``, as array operations on
    single ones are too short to pay.
    """
    of_lines, of_anchors = ["doc_id", "line", "tokens", "path", "leaf", "outline"], ["anchor", "before", "after"]

    def run(frames):
        for frame in frames:
            ids, texts, bits, rows, found = frame["doc_id"], frame["text"].tolist(), [], [], []
            for i in range(0, len(texts), at_once):
                split = [t.split() for t in texts[i:i + at_once]]
                words, sizes = word_hashes(list(chain.from_iterable(split))), list(map(len, split))
                bits += sketches(words, sizes)
                text, _, *named = anchors(words, sizes, passage_tokens)
                found.append((text + i, *named))
            for doc, text, own in zip(ids, texts, bits, strict=True):
                rows += [(*row, own) for row in line_rows(doc, text, min_tokens)]
            yield pd.DataFrame(rows, columns=[*of_lines, "sketch"]).assign(**dict.fromkeys(of_anchors))
            if found:
                text, *named = map(np.concatenate, zip(*found, strict=True))
                yield (pd.DataFrame({"doc_id": ids.to_numpy()[text], "sketch": np.array(bits, np.int64)[text]}
                                    | dict(zip(of_anchors, named, strict=True))).drop_duplicates().assign(**dict.fromkeys(of_lines[1:])))

    return staged(docs.selectExpr("doc_id", "coalesce(text, '') as text").mapInPandas(
        run, "doc_id long, sketch long, line int, tokens int, path long, leaf long, outline long, "
             "anchor long, before int, after int"), "line_templates")


def leaf_lines(docs: DataFrame, lines: DataFrame, min_documents: int) -> DataFrame:
    """Rows ``(leaf, path, sketch, codes)`` of the distinct lines that may merge.

    ``codes`` are the hashes of a line's tokens, ``sketch`` is that of its first
    document.  Leaves with too few documents for a template are left out.
    """
    long = lines.where("tokens >= 4")  # below, no token may differ
    leaves = (long.groupBy("leaf", "outline").agg(F.min("path").alias("low"), F.max("path").alias("high"))
              .groupBy("leaf").agg(F.count("*").alias("documents"), F.min("low").alias("low"), F.max("high").alias("high"))
              .where((F.col("documents") >= min_documents) & (F.col("low") != F.col("high"))).select("leaf"))
    wanted = (long.join(small_or_not(staged(leaves, "line_leaves")), "leaf")
              .groupBy("leaf", "path").agg(F.min(F.struct("doc_id", "line", "sketch")).alias("first"))
              .groupBy("first.doc_id").agg(F.collect_list(F.struct("leaf", "path", "first.line", "first.sketch")).alias("wanted")))

    def run(frames):
        for frame in frames:
            rows = []
            for text, own in zip(frame["text"], frame["wanted"], strict=True):
                split = text.split("\n")
                for at in own:
                    words = masked(split[at["line"]].split()) if at["line"] < len(split) else []
                    if key(words) == at["path"]:  # else another row with this id
                        rows.append((at["leaf"], at["path"], at["sketch"], word_hashes(words).view(np.int64)))
            yield pd.DataFrame(rows, columns=["leaf", "path", "sketch", "codes"])

    return staged(docs.selectExpr("doc_id", "coalesce(text, '') as text")
                  .join(small_or_not(staged(wanted, "line_documents")), "doc_id").select("text", "wanted")
                  .mapInPandas(run, "leaf long, path long, sketch long, codes array<long>"), "leaf_lines")


def columns(lines: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Paths, sketches and a row of token codes per distinct line, in the order of their paths."""
    lines = lines.drop_duplicates("path").sort_values("path")
    return lines["path"].to_numpy(), lines["sketch"].to_numpy().view(np.uint64), np.stack(lines["codes"].to_numpy())


def agreeing(codes: np.ndarray) -> int:
    """How many tokens the lines of a template have in common at least."""
    return codes.shape[1] - codes.shape[1] // 4


def templates(bits: np.ndarray, codes: np.ndarray) -> Iterator[tuple[list[int], np.ndarray]]:
    """The lines of each template, by number, and which of their tokens are constant.

    All lines of a template have three quarters of its tokens in common.  Lines
    of documents that are near copies are edits of one another, not fields of a
    template, and merge only into one that ``PROVEN`` other lines make out.
    """
    needed, free = agreeing(codes), np.ones(len(codes), bool)
    for i in range(len(codes)):
        if not free[i]:
            continue
        same, members = np.ones(codes.shape[1], bool), [i]
        alike = np.flatnonzero(free & (np.bitwise_count(bits ^ bits[i]) > RELATED_BITS))
        for j in alike[(codes[alike] == codes[i]).sum(axis=1) >= needed].tolist():
            both = same & (codes[j] == codes[i])
            if both.sum() >= needed and (np.bitwise_count(bits[members] ^ bits[j]) > RELATED_BITS).all():
                same = both
                members.append(j)
        if len(members) >= PROVEN:
            members = np.flatnonzero(free & (codes[:, same] == codes[i, same]).all(axis=1)).tolist()
        free[members] = False
        if len(members) > 1:
            yield members, same


def merge_leaves(lines: pd.DataFrame) -> pd.DataFrame:
    """Rows ``(path, template, constant)`` of the lines that merge within each leaf, with the number of constant tokens."""
    lines = lines.drop_duplicates(["leaf", "path"]).sort_values(["leaf", "path"])
    leaf, path = lines["leaf"].to_numpy(), lines["path"].to_numpy()
    bits, tokens, rows = lines["sketch"].to_numpy().view(np.uint64), lines["codes"].to_numpy(), []
    edges = [0, *(np.flatnonzero(np.diff(leaf)) + 1).tolist(), len(leaf)]
    for start, stop in pairwise(edges):
        if stop - start < 2:
            continue
        codes = np.stack(tokens[start:stop])
        for members, same in templates(bits[start:stop], codes):
            template = xxhash.xxh3_64_intdigest(np.where(same, codes[members[0]], OPEN).tobytes()) - (1 << 63)
            rows += [(path[start + j], template, int(same.sum())) for j in members]
    return pd.DataFrame(rows, columns=["path", "template", "constant"])


def merge_within(leaves: DataFrame, lines_at_once: int = 2000) -> DataFrame:
    """``merge_leaves`` over all ``leaves`` (a staged table), many small ones at a time."""
    groups = leaves.count() // lines_at_once + 1
    return (leaves.groupBy(F.pmod(F.xxhash64("leaf"), F.lit(groups)).alias("group"))
            .applyInPandas(merge_leaves, "path long, template long, constant int"))


def proven_templates(lines: pd.DataFrame) -> pd.DataFrame:
    """Rows ``(leaf, places, fields)``: where the templates of ``PROVEN`` lines or more are constant, and the codes there."""
    _, bits, codes = columns(lines)
    rows = [(lines["leaf"].iloc[0], np.flatnonzero(same), codes[members[0], same])
            for members, same in templates(bits, codes) if len(members) >= PROVEN]
    return pd.DataFrame(rows, columns=["leaf", "places", "fields"])


def link_lines(lines: pd.DataFrame) -> pd.DataFrame:
    """Links ``(a, b)`` that connect all lines of which one may merge with the other."""
    path, bits, codes = columns(lines)
    needed, group = agreeing(codes), np.arange(len(codes))
    for i in range(len(codes) - 1):
        later = i + 1 + np.flatnonzero(np.bitwise_count(bits[i + 1:] ^ bits[i]) > RELATED_BITS)
        found = np.unique(group[later[(codes[later] == codes[i]).sum(axis=1) >= needed]])
        if len(found) and (len(found) > 1 or found[0] != group[i]):
            found = np.append(found, group[i])
            group[np.isin(group, found)] = found.min()
    return pd.DataFrame({"a": path, "b": path[group]}).query("a != b")


def lines_of_large_templates(crowded: DataFrame, max_lines: int) -> DataFrame:
    """Rows ``(path, template, constant)`` of the lines whose template has more than ``max_lines``.

    So many lines show their template in the random parts of a leaf; all lines
    of the leaf are then held against it.
    """
    known = staged(crowded.groupBy("leaf", "part").applyInPandas(proven_templates, "leaf long, places array<int>, fields array<long>")
                   .distinct(), "proven_templates")
    fields = F.transform("places", lambda i: F.get("codes", i))
    fitting = staged(crowded.join(known.select("leaf", "places").distinct(), "leaf")
                     .select("path", F.xxhash64("leaf", "places", fields).alias("template"), F.size("places").alias("constant"))
                     .join(known.select(F.xxhash64("leaf", "places", "fields").alias("template")), "template", "left_semi")
                     .distinct(), "fitting_lines")
    large = fitting.groupBy("template").count().where(F.col("count") > max_lines)
    return staged(fitting.join(large, "template").select("path", "template", "constant"), "large_templates")


def merged_lines(leaves: DataFrame, max_lines: int) -> DataFrame:
    """Rows ``(path, template, constant)`` of the lines that merge.

    Leaves of up to ``max_lines`` lines merge as they are.  From larger ones,
    templates of more lines than that are taken first.  Every two parts of the
    others then meet, and lines that may merge, directly or through others, form
    a leaf of their own, which merges as it would within the whole.
    """
    large = staged(leaves.groupBy("leaf").count().where(F.col("count") > max_lines), "large_leaves")
    if large.isEmpty():
        return merge_within(leaves)
    large = small_or_not(large)
    parts = F.ceil(F.col("count") / max_lines).cast("int")
    crowded = staged(leaves.join(large, "leaf").withColumns({"parts": parts, "part": F.pmod(F.xxhash64("path"), parts).cast("int")})
                     .drop("count"), "crowded_leaves")
    settled = lines_of_large_templates(crowded, max_lines)
    rest = staged(crowded.join(settled, "path", "left_anti"), "crowded_leaves")
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part")))
    links = (rest.withColumn("other", other).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
             .groupBy("leaf", "low", "high").applyInPandas(link_lines, "a long, b long"))
    linked = components(links).select(F.col("node").alias("path"), F.col("component").alias("leaf"))
    whole = staged(leaves.join(large, "leaf", "left_anti").unionByName(rest.drop("leaf", "part", "parts").join(linked, "path")), "whole_leaves")
    return merge_within(whole).unionByName(settled)


def repeats(lines: DataFrame, min_documents: int, min_tokens: int, passage_tokens: int | None = None) -> DataFrame:
    """Rows ``(doc_id, line)`` of lines whose ``path`` recurs, without the first."""
    needed = min_documents * F.pow(F.lit(2), F.greatest(min_tokens - F.col("tokens"), F.lit(0)))
    passage = F.lit(False) if passage_tokens is None else (F.col("documents") >= 2) & (F.col("tokens") >= passage_tokens)
    shared = (lines.groupBy("path", "outline").agg(F.min(F.struct("doc_id", "line")).alias("first"),
                                                   F.max("tokens").alias("tokens"))
              .groupBy("path").agg(F.min("first").alias("first"), F.count("*").alias("documents"),
                                   F.max("tokens").alias("tokens"))
              .where((F.col("documents") >= needed) | passage))
    return (lines.join(shared.select("path", "first"), "path")
            .where(F.struct("doc_id", "line") != F.col("first")).select("doc_id", "line"))


def recurring_lines(docs: DataFrame, lines: DataFrame | None = None, min_documents: int = 5, min_tokens: int = 5,
                    passage_tokens: int = 50, max_leaf: int = 1000) -> DataFrame:
    """Rows ``(doc_id, line)`` of the lines to drop.

    A line of at least ``min_tokens`` tokens goes when it or its template recurs
    in ``min_documents`` unrelated documents, a passage of ``passage_tokens`` or
    more when it recurs in two.  Short lines are more often ordinary language:
    every token below ``min_tokens``, not counting those that a template leaves
    open, doubles the documents that a line needs.  The occurrence in the
    smallest document id stays.  ``lines`` are the ``marks`` of ``docs`` if known.
    """
    lines = (marks(docs, min_tokens, passage_tokens) if lines is None else lines).where("line is not null")
    merged = staged(merged_lines(leaf_lines(docs, lines, min_documents), max_leaf), "merged_lines")
    of_templates = (lines.join(small_or_not(merged), "path")
                    .select("doc_id", "line", "outline", F.col("template").alias("path"), F.col("constant").alias("tokens")))
    return (repeats(lines, min_documents, min_tokens, passage_tokens)
            .unionByName(repeats(of_templates, min_documents, min_tokens)).distinct())


def drop_recurring_lines(docs: DataFrame, min_documents: int = 5, min_tokens: int = 5,
                         passage_tokens: int = 50) -> DataFrame:
    """``docs`` with boilerplate taken out of ``text``, and ``lines_dropped``.

    Besides recurring lines, passages of ``passage_tokens`` words or more that
    unrelated documents share go, wherever they start and end; a line that this
    leaves blank is dropped.  All rows and other columns stay.  A null text
    stays null, and a text of which every line goes becomes empty.  Rows that
    repeat a ``doc_id`` lose the same lines.  An existing column
    ``lines_dropped`` is replaced.
    """
    texts = docs.select("doc_id", "text")
    found = marks(texts, min_tokens, passage_tokens)
    named = found.where("anchor is not null and doc_id is not null")
    span = F.struct("start", "stop")
    drop = (recurring_lines(texts, found, min_documents, min_tokens, passage_tokens)
            .withColumn("span", F.lit(None).cast("struct<start:int,stop:int>"))
            .unionByName(repeated_passages(texts, named, passage_tokens)
                         .select("doc_id", F.lit(None).cast("int").alias("line"), span.alias("span")))
            .groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set("line").alias("__drop"),
                                                         F.sort_array(F.collect_list("span")).alias("__spans")))
    lines = F.split("text", "\n")
    kept = F.filter(F.split(without_spans(F.col("text"), F.col("__spans")), "\n"), lambda x, i: ~F.array_contains("__drop", i)
                    & (x.rlike(r"\S") | ~F.get(lines, i).rlike(r"\S")))
    known = F.col("__doc").isNotNull()
    return (docs.join(drop, F.col("doc_id") == F.col("__doc"), "left").withColumn("__kept", F.when(known, kept))
            .withColumns({"lines_dropped": F.when(known, F.size(lines) - F.size("__kept")).otherwise(0),
                          "text": F.when(known, F.array_join("__kept", "\n")).otherwise(F.col("text"))})
            .drop("__doc", "__drop", "__spans", "__kept"))
