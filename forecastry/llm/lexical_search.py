"""Ranked lexical search with exact integer scores, term-at-a-time for rare terms, document-at-a-time for the rest.

Documents are indexed in shards, each within one task.  For every query, the
short posting lists of a shard are summed into accumulators first.  From then on
these are one more list with a known greatest score, beside the long lists.  The
lists are walked together in order of documents; lists that cannot lift a
document into the best ``k`` by themselves are only looked into where the other
lists have left a document within reach.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

#: ASCII letters in lower case and digits; all other ASCII characters separate terms.
TERM_BYTES = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def query_terms(items: DataFrame) -> DataFrame:
    """Distinct rows ``(item_id, term)``."""
    def run(frames):
        for frame in frames:
            found = frame["text"].map(lambda t: list(set(terms(t))))
            yield pd.DataFrame({"item_id": frame["item_id"], "term": found}).explode("term").dropna()

    return (items.where("item_id is not null").select("item_id", F.col("text").cast("binary").alias("text"))
            .mapInPandas(run, "item_id long, term binary").distinct())


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Rows ``(doc_id, size, terms, counts)``: all terms of a document counted, those of the queries listed."""
    def run(frames):
        for frame in frames:
            sizes, found, counts = [], [], []
            for text in frame["text"]:
                own = terms(text)
                code, count = np.unique(np.fromiter(map(vocabulary.get, own, repeat(-1)), np.int32, len(own)), return_counts=True)
                sizes.append(len(own))
                found.append(code[code >= 0])
                counts.append(count[code >= 0])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "size": sizes, "terms": found, "counts": counts})

    return (docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInPandas(run, "doc_id long, size long, terms array<int>, counts array<int>"))


class Best:
    """The ``k`` highest scores so far, equal ones by ascending id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A score below this one cannot enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


def accumulated(lists: list, size: int):
    """Short posting lists ``(places, scores, greatest)`` summed into a single one."""
    total = np.zeros(size, np.int64)
    for places, scores, _ in lists:
        total[places] += scores
    places = np.flatnonzero(total)
    return places, total[places], int(total.max())


def search_shard(lists: list, ids: np.ndarray, best: Best, short: float = 1 / 64, step: int = 2048) -> None:
    """Enter a shard's best documents for one query into ``best``.

    ``lists`` are posting lists ``(places, scores, greatest)`` by ascending place in ``ids``.  Those that hold up
    to the share ``short`` of the shard become accumulators.
    """
    rare = [x for x in lists if len(x[0]) <= short * len(ids)]
    walked = [x for x in lists if len(x[0]) > short * len(ids)] + ([accumulated(rare, len(ids))] if rare else [])
    walked.sort(key=lambda x: x[2])
    reach = np.cumsum([x[2] for x in walked])  # of a document in this list and those before
    for low in range(0, len(ids), step):
        first = int(np.searchsorted(reach, best.least))  # lists before it reach nothing by themselves
        if first == len(walked):
            return
        total = np.zeros(min(step, len(ids) - low), np.int64)
        for places, scores, _ in walked[first:]:
            start, stop = np.searchsorted(places, (low, low + step))
            total[places[start:stop] - low] += scores[start:stop]
        left = np.flatnonzero(total)
        for i in range(first - 1, -1, -1):
            left = left[total[left] + reach[i] >= best.least]
            places, scores, _ = walked[i]
            at = np.minimum(np.searchsorted(places, left + low), len(places) - 1)  # skips what lies between
            total[left] += np.where(places[at] == left + low, scores[at], 0)
        left = left[total[left] >= best.least]
        if len(left):
            best.add(ids[left + low], total[left])


def search_index(index: DataFrame, queries: dict[int, np.ndarray], weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """Rows ``(item_id, doc_id, score)``: the best ``k`` of every task, each Arrow batch being one shard."""
    def run(frames):
        found = {item: Best(k) for item in queries}
        for frame in frames:
            frame = frame.sort_values("doc_id")
            sizes = frame["terms"].str.len().to_numpy()
            if not sizes.sum():
                continue
            term, count = (np.concatenate(frame[c].to_numpy()).astype(np.int64) for c in ("terms", "counts"))
            place = np.repeat(np.arange(len(frame)), sizes)
            norm = 10 + 90 * frame["size"].to_numpy() * documents // length
            score = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[place]))
            order = np.argsort(term, kind="stable")
            term, place, score = term[order], place[order], score[order]
            starts = np.flatnonzero(np.diff(term, prepend=-1))
            lists = dict(zip(term[starts].tolist(), zip(np.split(place, starts[1:]), np.split(score, starts[1:]),
                                                        np.maximum.reduceat(score, starts).tolist(), strict=True), strict=True))
            for item, wanted in queries.items():
                if held := [lists[t] for t in wanted.tolist() if t in lists]:
                    search_shard(held, frame["doc_id"].to_numpy(), found[item])
        for item, best in found.items():
            yield pd.DataFrame({"item_id": item, "doc_id": best.ids, "score": best.scores})

    return index.mapInPandas(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, terms_per_block: int = 500_000) -> DataFrame:
    """Rows ``(item_id, rank, doc_id, score)``: the ``k`` documents with the highest score above 0 for each item.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased.  A document
    scores, for every distinct term of the item, the term's weight times a saturating share of its count there,
    in integers; rare terms weigh more and long documents count less.  Equal scores are ordered by ``doc_id``.

    Items are searched in blocks of about ``terms_per_block`` distinct terms, which is what a task holds of them.
    Null and empty texts have no terms.  Rows of ``items`` with one id are one item, and rows without an id are
    left out on both sides.  Repeated documents rank one after the other.
    """
    wanted = staged(query_terms(items), "query_terms")
    blocks = -(-wanted.count() // terms_per_block) or 1
    best = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        codes, names = pd.factorize(rows["term"].map(bytes))
        index = staged(index_documents(docs, {t: i for i, t in enumerate(names)}), "search_index")
        sums = index.agg(F.count_if(F.col("size") > 0).alias("documents"), F.coalesce(F.sum("size"), F.lit(0)).alias("length")).first()
        held = np.zeros(len(names), np.int64)
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            held[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * sums.documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        queries = {int(item): codes[at] for item, at in rows.groupby("item_id").indices.items()}
        found = search_index(index, queries, weights, sums.documents, max(sums.length, 1), k)
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
