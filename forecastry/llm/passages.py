"""Long passages that otherwise different documents share, wherever they start.

Every run of a given number of words counts, also inside a line or across line
breaks.  As hashing all of them would multiply the corpus, each document first
names some shorter runs chosen by content: the least hash of every window, so a
passage names the same ones in each document.  Those that recur are told apart
by the words before and after them.  Only where these recur as well are all runs
compared, and overlapping matches join to the exact span.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import small_or_not, staged
from .ngram_join import MIX, scramble, word_hashes

#: Which code points are white space; the last entry stands for all beyond.
BLANK = np.array([*(chr(i).isspace() for i in range(0x3001)), False])
#: Of the 64 bits of two sketches, unrelated texts differ in 32 and texts with half their shingles in common in 16.
RELATED_BITS = 16
#: Where the 64 shingles that a sketch looks at are sought.
SLOTS = np.arange(64, dtype=np.uint64) << np.uint64(58)


def chain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return scramble(a * MIX[1] + b)


def over_runs(x: np.ndarray, n: int, join) -> np.ndarray:
    """``join`` over every run of ``n`` neighbours in ``x``, by doubling."""
    total, done, span, count = None, 0, 1, len(x) - n + 1
    while True:
        if n & span:
            part = x[done:done + count]
            total, done = part if total is None else join(total, part), done + span
        if done == n:
            return total
        x, span = join(x[:-span], x[span:]), 2 * span


def sketch(words: np.ndarray) -> int:
    """64 bits, of which texts share the more the more four-word shingles they share."""
    return sketch_of(over_runs(words, min(4, len(words)), chain))


def sketch_of(shingles: np.ndarray) -> int:
    grams = np.sort(shingles)
    least = grams[np.searchsorted(grams, SLOTS) % len(grams)]
    return int(np.packbits((least >> np.uint64(7) & np.uint64(1)).astype(np.uint8)).view(np.int64)[0])


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and where the blanks after it on its line stop."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    blank = BLANK[np.minimum(codes, len(BLANK) - 1)]
    start = np.flatnonzero(~blank & np.concatenate([[True], blank])[:-1])
    breaks = np.append(np.flatnonzero(codes == ord("\n")), len(codes))
    return start, np.minimum(np.append(start[1:], len(codes)), breaks[np.searchsorted(breaks, start)])


def sketches(words: np.ndarray, sizes: list[int]) -> list[int]:
    """The sketch of each text; ``words`` are the hashes of all their words, ``sizes`` the numbers of words."""
    shingles, found, start = over_runs(words, 4, chain) if len(words) >= 4 else words, [], 0
    for size in sizes:
        found.append(0 if not size else sketch(words[start:start + size]) if size < 4 else sketch_of(shingles[start:start + size - 3]))
        start += size
    return found


def anchors(words: np.ndarray, sizes: list[int], length: int) -> tuple[np.ndarray, ...]:
    """Arrays ``(text, place, anchor, before, after)``: at least one anchor in every run of ``length`` words.

    ``place`` is the number of the word, over all texts, at which the anchor starts.  A run
    of ``length`` words around an anchor has at least half of its other words either
    before or after it.  ``before`` and ``after`` name the anchor with these words.
    """
    short = max(1, length // 3)
    spare = length - short
    half = (spare + 1) // 2
    if len(words) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.int32),) * 2
    runs, text = over_runs(words, short, chain), np.repeat(np.arange(len(sizes)), sizes)
    within = text[:len(text) - length + 1] == text[length - 1:]
    least = np.where(within, over_runs(runs, spare + 1, np.minimum), np.uint64(0))
    edge = np.zeros(spare, np.uint64)
    at = np.flatnonzero((over_runs(np.concatenate([edge, least, edge]), spare + 1, np.maximum) == runs) & (runs > 0))
    near = over_runs(words, max(1, half), chain)
    names = [chain(near.take(at + step, mode="clip"), runs[at]).astype(np.uint32).view(np.int32) for step in (-half, short)]
    return text[at], at, runs[at].view(np.int64), *names


def runs_at_anchors(docs: DataFrame, words: int) -> DataFrame:
    """Rows ``(doc_id, sketch, run, start, stop)`` of the runs of ``words`` words around the anchors that the column ``sides`` names."""
    spare = words - max(1, words // 3)
    half = (spare + 1) // 2

    def run(frames):
        for frame in frames:
            parts = [(np.empty(0, np.int64),) * 5]
            for doc, text, sides in zip(frame["doc_id"], frame["text"], frame["sides"], strict=True):
                own = word_hashes(text.split())
                _, place, _, before, after = anchors(own, [len(own)], words)
                starts = np.concatenate([place[np.isin(before, sides)] - spare, place[np.isin(after, sides)] - half])
                wanted = np.zeros(len(own) + 1, bool)
                wanted[np.clip(starts[:, None] + np.arange(half + 1), -1, len(own) - words + 1)] = True
                at = np.flatnonzero(wanted[:max(0, len(own) - words + 1)])
                if not len(at):  # another row with this id
                    continue
                start, stop = word_spans(text)
                parts.append((np.full(len(at), doc), np.full(len(at), sketch(own)), over_runs(own, words, chain)[at].view(np.int64),
                              start[at].astype(np.int32), stop[at + words - 1].astype(np.int32)))
            yield pd.DataFrame(dict(zip(("doc_id", "sketch", "run", "start", "stop"), map(np.concatenate, zip(*parts)), strict=True)))

    return docs.select("doc_id", "text", "sides").mapInPandas(run, "doc_id long, sketch long, run long, start int, stop int")


def unrelated(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) > RELATED_BITS


def in_unrelated(rows: DataFrame, *key: str, **more: Column) -> DataFrame:
    """Keys that may recur in unrelated documents, with the aggregates ``more``."""
    return small_or_not(staged(rows.groupBy(*key).agg(
        F.bit_or("sketch").alias("any"), F.bit_and("sketch").alias("all"), *[c.alias(n) for n, c in more.items()])
        .where(unrelated(F.col("any"), F.col("all"))).select(*key, *more), "shared_passages"))


def repeated_passages(docs: DataFrame, named: DataFrame, words: int = 50) -> DataFrame:
    """Spans ``(doc_id, start, stop)`` in characters that an unrelated document holds too.

    ``named`` holds the ``anchors`` of all texts with ``doc_id`` and ``sketch``.  The
    document with the smallest id keeps the passage.  Documents with about half of
    their wording in common or more are copies and keep theirs as well.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    around = staged(named.join(in_unrelated(named, "anchor"), "anchor")
                    .select("doc_id", "sketch", "anchor", F.explode(F.array("before", "after")).alias("side")), "passage_sides")
    wanted = (around.join(in_unrelated(around, "anchor", "side"), ["anchor", "side"])
              .groupBy("doc_id").agg(F.collect_set("side").alias("sides")))
    runs = staged(runs_at_anchors(texts.join(small_or_not(staged(wanted, "passage_documents")), "doc_id"), words), "passage_runs")
    firsts = in_unrelated(runs, "run", first=F.min(F.struct("doc_id", "sketch")))
    held = (runs.join(firsts, "run")
            .where((F.col("doc_id") != F.col("first.doc_id")) & unrelated(F.col("sketch"), F.col("first.sketch"))))
    order = Window.partitionBy("doc_id").orderBy("start", "stop")
    apart = F.col("start") > F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (held.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("nth", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "nth").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .select("doc_id", "start", "stop"))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the characters of sorted ``spans``, except for their line breaks."""
    def end(i):
        return F.coalesce(F.get(spans, i)["stop"], F.lit(0))

    kept = F.transform(spans, lambda s, i: F.concat(
        F.substring(text, end(i - 1) + 1, s["start"] - end(i - 1)),
        F.regexp_replace(F.substring(text, s["start"] + 1, s["stop"] - s["start"]), "[^\n]+", "")))
    return F.concat(F.array_join(kept, ""), F.substring(text, end(F.size(spans) - 1) + 1, F.length(text)))
