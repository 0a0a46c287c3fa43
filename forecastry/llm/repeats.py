"""Remove every long run of words that also stands elsewhere in the corpus, by suffix automata.

A window is a fixed number of neighbouring words.  Each window is named by the
least hash of the short runs within it, so equal windows have equal names
wherever they stand.  Neighbouring windows of one name form a stretch, and the
stretches of a name are all that its windows need to be compared with.  Names
that occur once are done with, unless a window recurs within their stretch, and
so are stretches that only occur as copies.

The other stretches are the reference.  It is dealt into shards of bounded size
by name, every shard becomes one suffix automaton, and the stretches stream
through the automaton of their shard: after each word, the matching state tells
how often the last words occur in all.  Repeated windows that overlap join to
maximal spans, which are cut from the texts.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import staged
from .ngram_join import MIX, scramble, sorted_set, word_hashes
from .passages import chain, over_runs

#: Words of the short runs whose least hash names a window.
NAMED_BY = 8
#: Windows in a stretch at most, which bounds stretches of periodic texts.
LONGEST = 64


class SuffixAutomaton:
    """All runs of the words added, with the number of places where each stands.

    State ``i`` stands for runs that end at the same places; the longest has ``size[i]`` words, and shorter
    ones that end at more places belong to ``link[i]``.
    """

    def __init__(self):
        self.after, self.link, self.size, self.seen = [{}], [-1], [0], [0]

    def _state(self, after: dict, link: int, size: int) -> int:
        self.after.append(after)
        self.link.append(link)
        self.size.append(size)
        self.seen.append(0)
        return len(self.size) - 1

    def _apart(self, state: int, word: int, to: int) -> int:
        """The state of the runs of ``state`` followed by ``word``, split from ``to`` if that also has longer ones."""
        if self.size[to] == self.size[state] + 1:
            return to
        new = self._state(dict(self.after[to]), self.link[to], self.size[state] + 1)
        self.link[to] = new
        while state >= 0 and self.after[state].get(word) == to:
            self.after[state][word] = new
            state = self.link[state]
        return new

    def add(self, words: list[int], copies: int = 1) -> None:
        last = 0
        for word in words:
            to = self.after[last].get(word)
            if to is None:
                new, state = self._state({}, 0, self.size[last] + 1), last
                while state >= 0 and word not in self.after[state]:
                    self.after[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._apart(state, word, self.after[state][word])
                last = new
            else:
                last = self._apart(last, word, to)
            self.seen[last] += copies

    def count(self) -> None:
        """Give every state the places of the longer runs that end in its own."""
        for state in np.argsort(self.size)[:0:-1].tolist():
            self.seen[self.link[state]] += self.seen[state]

    def matches(self, words: list[int], length: int) -> list[int]:
        """For each run of ``length`` words, the number of places where it stands in the words added."""
        state, matched, out = 0, 0, []
        for word in words:
            while state and word not in self.after[state]:
                state = self.link[state]
                matched = self.size[state]
            if word in self.after[state]:
                state, matched = self.after[state][word], matched + 1
            while state and self.size[self.link[state]] >= length:
                state = self.link[state]
                matched = self.size[state]
            out.append(self.seen[state] if matched >= length else 0)
        return out[length - 1:]


def hashes_of(text: bytes | None) -> np.ndarray:
    return word_hashes((text or b"").split())


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


class RunHashes:
    """Hashes of runs of any length by differences of running sums."""

    base = int(MIX[4])
    up, down = powers(base, 1 << 12), powers(pow(base, -1, 1 << 64), 1 << 12)

    def __init__(self, words: np.ndarray):
        if len(words) >= len(self.up):
            type(self).up = powers(self.base, 2 * len(words))
            type(self).down = powers(pow(self.base, -1, 1 << 64), 2 * len(words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(words) * self.up[:len(words)])])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return scramble((self.sums[stop] - self.sums[start]) * self.down[start])


def stretches(texts: DataFrame, words: int) -> DataFrame:
    """Rows ``(doc, mark, start, windows, name, run, again)``; every window of a text lies in exactly one of them.

    ``again`` tells whether a window stands twice within the stretch, as in periodic texts.
    """
    short = min(NAMED_BY, words)

    def run(frames):
        for frame in frames:
            parts = []
            for doc, mark, text in zip(frame["doc"], frame["mark"], frame["text"], strict=True):
                own = hashes_of(text)
                if len(own) < words:
                    continue
                least = over_runs(over_runs(own, short, chain), words - short + 1, np.minimum)
                start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                long = np.diff(start, append=len(least)) > LONGEST
                if long.any():
                    ends = np.append(start[1:], len(least))
                    start = np.concatenate([start[~long], *(np.arange(a, b, LONGEST) for a, b in zip(start[long], ends[long]))])
                    start.sort()
                stop, hashes, at = np.append(start[1:], len(least)), RunHashes(own), np.arange(len(least))
                windows, again = hashes.of(at, at + words), np.zeros(len(start), bool)
                if len(sorted_set(windows)) < len(windows):
                    stretch = np.repeat(np.arange(len(start)), stop - start)
                    order = np.lexsort((windows, stretch))
                    same = (np.diff(stretch[order]) == 0) & (windows[order][1:] == windows[order][:-1])
                    again[stretch[order][1:][same]] = True
                parts.append(pd.DataFrame({"doc": doc, "mark": mark, "start": start, "windows": stop - start, "name": least[start].view(np.int64),
                                           "run": hashes.of(start, stop + words - 1).view(np.int64), "again": again}))
            if parts:
                yield pd.concat(parts)

    return texts.mapInPandas(run, "doc long, mark long, start int, windows int, name long, run long, again boolean")


def with_words(texts: DataFrame, first: DataFrame, words: int) -> DataFrame:
    """The rows ``first`` with the word hashes of their stretches, read from the texts they stand in.

    A text that occurs in several equal rows gives its stretches as many times.
    """
    asked = first.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "windows", "name", "run", "copies")).alias("asked"))

    def run(frames):
        for frame in frames:
            rows = []
            for text, asked in zip(frame["text"], frame["asked"], strict=True):
                own = hashes_of(text)
                rows += [(x["name"], x["run"], x["copies"], own[x["start"]:x["start"] + x["windows"] + words - 1].tobytes()) for x in asked]
            yield pd.DataFrame(rows, columns=["name", "run", "copies", "words"])

    return (texts.join(asked, ["doc", "mark"]).select("text", "asked")
            .mapInPandas(run, "name long, run long, copies long, words binary"))


def matched_in_shards(reference: DataFrame, words: int, per_shard: int) -> DataFrame:
    """Rows ``(name, run, first, last)``: windows of a stretch that stand elsewhere too, by one automaton a shard."""
    shards = -(-reference.count() // per_shard) or 1

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        automaton, frame = SuffixAutomaton(), frame.drop_duplicates(["name", "run"])
        texts = [np.frombuffer(x, np.uint64).tolist() for x in frame["words"]]
        for text, copies in zip(texts, frame["copies"].tolist(), strict=True):
            automaton.add(text, copies)
        automaton.count()
        out = []
        for text, name, key in zip(texts, frame["name"], frame["run"], strict=True):
            again = np.array(automaton.matches(text, words)) > 1
            edges = np.flatnonzero(np.diff(again, prepend=False, append=False))
            out += [(name, key, a, b - 1) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        return pd.DataFrame(out, columns=["name", "run", "first", "last"])

    return reference.groupBy(F.pmod(F.xxhash64("name"), F.lit(shards)).alias("shard")).applyInPandas(
        run, "name long, run long, first int, last int")


def matched_by_window(reference: DataFrame, words: int) -> DataFrame:
    """The same for names with more stretches than a shard holds: windows are counted one by one."""
    def run(frames):
        for frame in frames:
            parts = [pd.DataFrame({"name": [], "run": [], "copies": [], "first": [], "window": []}, dtype=np.int64)]
            for name, key, copies, text in frame[["name", "run", "copies", "words"]].itertuples(index=False):
                own = np.frombuffer(text, np.uint64)
                at = np.arange(len(own) - words + 1)
                parts.append(pd.DataFrame({"name": name, "run": key, "copies": copies, "first": at,
                                           "window": RunHashes(own).of(at, at + words).view(np.int64)}))
            yield pd.concat(parts)

    windows = staged(reference.dropDuplicates(["name", "run"]).mapInPandas(run, "name long, run long, copies long, first int, window long"), "common_windows")
    again = windows.groupBy("name", "window").agg(F.sum("copies").alias("n")).where("n > 1")
    return windows.join(again, ["name", "window"]).select("name", "run", "first", F.col("first").alias("last"))


def repeated_spans(texts: DataFrame, words: int, per_shard: int) -> DataFrame:
    """Rows ``(doc, mark, spans)``: words ``start`` to before ``stop`` of windows that stand elsewhere too."""
    found = staged(stretches(texts, words), "stretches")
    names = found.groupBy("name").agg(F.count("*").alias("n"), ((F.min("run") != F.max("run")) | F.max("again")).alias("differ")).where("n > 1 or differ")
    found = staged(found.join(names.select("name", "differ"), "name"), "named_again")
    reference = found.where("differ").groupBy("name", "run").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "mark", "start", "windows")).alias("at"))
    reference = staged(with_words(texts, reference.select("name", "run", "copies", "at.*"), words), "reference")
    many = reference.groupBy("name").count().where(F.col("count") > per_shard).select("name")
    matched = matched_in_shards(reference.join(many, "name", "left_anti"), words, per_shard).unionByName(
        matched_by_window(reference.join(many, "name", "left_semi"), words))
    spans = found.where("not differ").select("doc", "mark", "start", (F.col("start") + F.col("windows") + words - 1).alias("stop")).unionByName(
        found.where("differ").join(staged(matched, "matched"), ["name", "run"])
        .select("doc", "mark", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + words).alias("stop")))
    return spans.groupBy("doc", "mark").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


@F.pandas_udf(T.StructType().add("text", "string").add("n_words", "long").add("n_removed", "long"))
def without_spans(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    """Texts without the words of their spans, joined by one space."""
    rows = []
    for text, start, stop in zip(texts, starts, stops, strict=True):
        own = (text or b"").split()
        keep = np.ones(len(own), bool)
        for a, b in zip(start, stop, strict=True) if start is not None else ():
            keep[a:b] = False
        rows.append((b" ".join(compress(own, keep.tolist())).decode(), len(own), len(own) - int(keep.sum())))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def drop_repeats(docs: DataFrame, words: int = 35, per_shard: int = 2000) -> DataFrame:
    """Rows ``(doc_id, text, n_words, n_removed)``: texts without runs of ``words`` words that stand anywhere else.

    Words are separated by ASCII white space and compared as they are.  A word goes if some window of ``words``
    neighbouring words that covers it also starts at another place, in this text or another one; all windows are
    judged on the texts as given, so no copy is kept.  The words left are joined by one space.

    Null and empty texts have no words and become empty.  Repeated rows are texts like any other, so long ones
    lose all that they share.  ``per_shard`` is the number of stretches in one automaton, which bounds the memory
    of a task; the result doesn't depend on it.
    """
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc"), F.xxhash64("doc_id", "text").alias("mark"),
                        F.col("text").cast("binary").alias("text"))

    spans = repeated_spans(texts.drop("doc_id"), words, per_shard)
    return (texts.join(spans, ["doc", "mark"], "left").select("doc_id", without_spans("text", "spans.start", "spans.stop").alias("left"))
            .select("doc_id", "left.*"))
