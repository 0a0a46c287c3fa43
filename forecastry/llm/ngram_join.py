"""Exact Jaccard self-join of word n-gram sets by a prefix tree.

A text's set of word n-grams is a sorted list of 64-bit hashes, which is a
global order.  Sets that may link are stored in a **trie** of such lists; a
search walks the tree with one set, shares the overlap counted so far between
all sets below a node, and leaves a subtree as soon as the elements that remain
cannot reach the overlap it needs.

Only sets that can link meet in a task.  By the pigeonhole principle, two sets
that differ in at most ``k`` elements agree on one of ``k + 1`` parts of the
hash range, so the parts' hashes, a tenth of the elements at a threshold of
0.9, lead candidates to a common block.  Links come back as stars of what each
task has found connected, never as all pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import components, small_or_not, staged

MIX = [np.uint64(x | 1) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                  0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def word_hashes(words: list[str] | list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def sorted_set(x: np.ndarray) -> np.ndarray:
    """The distinct elements in order; ``np.unique`` takes several times as long for short arrays."""
    x = np.sort(x)
    first = np.ones(len(x), bool)
    np.not_equal(x[1:], x[:-1], out=first[1:])
    return x[first]


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX[0]
    return x ^ (x >> np.uint64(29))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` neighbours in ``words``."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = scramble(total + words[i:count + i] * MIX[i % len(MIX)])
    return total


def ngram_sets_of(texts: Iterable[str], n: int, at_once: int = 100) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct ``n``-word shingles of each text.

    Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer
    words has one shingle of all of them, a text without words has none.  Texts
    are hashed ``at_once``, as array operations on single ones are too short to
    pay; runs across two texts are left out.
    """
    texts = list(texts)
    for i in range(0, len(texts), at_once):
        split = [t.encode(errors="replace").lower().split() for t in texts[i:i + at_once]]
        words = word_hashes(list(chain.from_iterable(split)))
        runs, start = shingles(words, n), 0
        for size in map(len, split):
            stop = start + size
            yield sorted_set(runs[start:stop - n + 1] if size >= n else shingles(words[start:stop], size)[:size])
            start = stop


def ngram_set(text: str, n: int) -> np.ndarray:
    return next(ngram_sets_of([text], n))


class Links:
    """Union-find over the rows of one task."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        self.up[self.root(i)] = self.root(j)


def alike(sets: list[np.ndarray], side: np.ndarray, threshold: Fraction, bits: int = 2048) -> list[list[int]]:
    """Groups of sets that may link, by bitmaps of the parity of their elements.

    Two sets differ in at least as many elements as their bitmaps do in bits, so
    no link crosses groups.  With two sides, only sets of different sides count.
    """
    parity = np.zeros((len(sets), bits // 64), np.uint64)
    for i, items in enumerate(sets):
        odd = np.bincount((items % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
        parity[i] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    size, share, links = np.array([len(x) for x in sets]), float((1 - threshold) / (1 + threshold)), Links(len(sets))
    one = len(np.unique(side)) < 2
    first = np.arange(len(sets)) if one else np.flatnonzero(side == side.min())
    second = first if one else np.flatnonzero(side != side.min())
    other, sizes = parity[second], size[second]
    for k, i in enumerate(first.tolist()):
        start = k + 1 if one else 0
        apart = np.bitwise_count(other[start:] ^ parity[i]).sum(axis=1, dtype=np.int64)
        for j in second[start:][apart <= share * (sizes[start:] + size[i]) + 1e-6].tolist():
            links.join(i, j)
    groups: dict[int, list[int]] = {}
    for i in range(len(sets)):
        groups.setdefault(links.root(i), []).append(i)
    return [g for g in groups.values() if len(g) > 1]


class Trie:
    """Compressed prefix tree of sorted hash lists.

    A node is ``[elements, children, smallest size, largest size, members]``;
    sizes are those of whole sets in the subtree.
    """

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        self.root = [np.empty(0, np.uint64), {}, 1 << 60, 0, []]

    def add(self, items: np.ndarray, member: int) -> None:
        node, at, size = self.root, 0, len(items)
        while True:
            node[2], node[3] = min(node[2], size), max(node[3], size)
            if at == size:
                node[4].append(member)
                return
            child = node[1].get(int(items[at]))
            if child is None:
                node[1][int(items[at])] = [items[at:], {}, size, size, [member]]
                return
            own = child[0]
            n = min(len(own), size - at)
            differ = np.flatnonzero(own[:n] != items[at:at + n])
            same = int(differ[0]) if len(differ) else n
            if same < len(own):  # split the edge
                lower = [own[same:], child[1], child[2], child[3], child[4]]
                child = node[1][int(items[at])] = [own[:same], {int(own[same]): lower}, child[2], child[3], []]
            node, at = child, at + same

    def search(self, items: np.ndarray, skip=lambda member: False):
        """Yield the members whose sets reach the threshold with ``items``.

        A leaf whose members ``skip`` holds for is left out.
        """
        size, t = len(items), self.threshold
        low = -(-size * t.numerator // t.denominator)
        todo = [(self.root, 0, 0, 0)]  # node, place in items, elements above, overlap above
        while todo:
            node, at, above, overlap = todo.pop()
            own, children, least, most, members = node
            if most < low or least * t > size:
                continue
            if not children and skip(members[0]):
                continue
            if len(own):
                rest = items[at:]
                places = np.searchsorted(rest, own)
                inside = places < len(rest)
                overlap += int(np.count_nonzero(rest[places[inside]] == own[inside]))
                at += int(places[-1]) + bool(inside[-1] and rest[places[-1]] == own[-1])
                above += len(own)
            # The smallest fitting set below needs an overlap of t (|x| + |y|) / (1 + t).
            need = (size + max(least, low, above)) * float(t / (1 + t)) - 1e-6
            if overlap + min(size - at, most - above) < need:
                continue
            if members and overlap * t.denominator >= t.numerator * (size + above - overlap):
                yield from members
            todo += [(c, at, above, overlap) for c in children.values()]


def size_bounds(size: int, t: Fraction) -> list[int]:
    """Lower bounds of the size classes up to two beyond that of ``size``.

    Classes grow by ``1 / t``, so sets that may link are in one class or two
    neighbouring ones.
    """
    bounds = [1]
    while len(bounds) < 4 or bounds[-4] <= size:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] / t) + 1))
    return bounds


def part_keys(items: np.ndarray, common: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Hashes of the parts by which ``items`` meets every set that may link with it.

    The class of the larger of two sets fixes the number of parts, so a set
    takes part under its own class and the next.

    With ``m`` parts and at most ``d`` differing elements, ``m - d`` parts agree.
    The parts with the fewest elements, which unrelated texts may share, are left
    out as long as they are fewer than that: one of the others agrees then, and
    it has as many elements on both sides, so both sets keep it.

    Elements in ``common``, those of passages that many texts share, are left out
    too where enough others remain.  Two sets' numbers of other elements differ by
    ``d`` at most; sets within ``d`` of the limit use both ways, so a pair always
    has one way in common.
    """
    size, t, keys = len(items), threshold, []
    if not size:
        return np.empty(0, np.int64)
    bounds = size_bounds(size, t)
    own = int(np.searchsorted(bounds, size, side="right")) - 1
    rare = items
    if len(common):
        rare = items[common[np.minimum(np.searchsorted(common, items), len(common) - 1)] != items]
    for k in (own, own + 1):
        if k > own and size < bounds[k] * t:
            continue
        differ = int((1 - t) / (1 + t) * 2 * (bounds[k + 1] - 1))
        parts = differ + 1 + differ // 8
        limit = bounds[k] // 2
        for way, used in ((0, rare), (1, items)):
            if way == 0 and len(rare) <= limit or way == 1 and len(rare) > limit + differ:
                continue
            part = (scramble(used) % np.uint64(parts)).astype(np.int64)
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, part, scramble(used * MIX[1]))
            filled = np.bincount(part, minlength=parts)
            weak = np.sort(filled)[parts - differ - 1]  # fewer than parts - differ have less than this
            salt = np.uint64(xxhash.xxh3_64_intdigest(f"{k}/{way}"))
            keys.append(scramble(sums + salt + np.arange(parts, dtype=np.uint64) * MIX[3])[filled >= weak])
    return np.concatenate(keys).view(np.int64)


def common_ngrams(counted: DataFrame, texts: int, share: float = 0.001, least: int = 20) -> np.ndarray:
    """Sorted hashes of n-grams that about ``share`` of all ``texts`` or more have.

    ``counted`` holds counts ``(ngram, n)`` by runs of texts.  At most ``1 / share``
    times the mean set size can be common, whatever the corpus.
    """
    found = counted.groupBy("ngram").agg(F.sum("n").alias("n")).where(F.col("n") >= max(least, int(texts * share)))
    return np.sort(found.toPandas()["ngram"].to_numpy(np.int64).view(np.uint64))


def ngram_sets(texts: DataFrame, n: int, run_ngrams: int = 1_500_000) -> DataFrame:
    """Rows ``(doc_id, n_shingles, digest)`` per text, and rows ``(ngram, n)``, whose ``digest`` is null.

    ``digest`` identifies equal sets.  Tasks count n-grams in runs of texts and
    pass on those that recur there, so counts may fall short; which n-grams are
    common only steers the search.
    """
    def run(frames):
        held, size = [], 0
        for frame in frames:
            sets = list(ngram_sets_of(frame["text"], n))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_shingles": list(map(len, sets)),
                                "digest": [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], "ngram": None, "n": None})
            held += sets
            size += sum(map(len, sets))
            if size > run_ngrams:
                yield recurring(held)
                held, size = [], 0
        if held:
            yield recurring(held)

    def recurring(held: list[np.ndarray]) -> pd.DataFrame:
        ngrams, counts = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"doc_id": None, "n_shingles": None, "digest": None, "ngram": ngrams[counts > 2].view(np.int64), "n": counts[counts > 2]})

    return texts.mapInPandas(run, "doc_id long, n_shingles long, digest binary, ngram long, n long")


def met_parts(ids: np.ndarray, held: list[np.ndarray]) -> pd.DataFrame:
    """Rows ``(doc_id, part)`` that connect the same texts as all parts in ``held`` do.

    Texts that share parts here are connected at once: each distinct part stays
    with one of them, and each of the others gets one part in common with it.  A
    part of very many texts thus has one row per run of texts.
    """
    owner = np.repeat(np.arange(len(ids)), [len(x) for x in held])
    parts, place, inverse = np.unique(np.concatenate(held), return_index=True, return_inverse=True)
    head = owner[place]
    apart = owner != head[inverse]
    links = Links(len(ids))
    for pair in np.unique(owner[apart] * len(ids) + head[inverse][apart]).tolist():
        links.join(*divmod(pair, len(ids)))
    root = np.array([links.root(i) for i in range(len(ids))])
    linked = np.flatnonzero(root != np.arange(len(ids)))
    joint = scramble(ids[linked].astype(np.uint64) * MIX[2] + MIX[4]).view(np.int64)
    return pd.DataFrame({"doc_id": ids[np.concatenate([root[head], linked, root[linked]])],
                         "part": np.concatenate([parts, joint, joint])})


def shared_parts(texts: DataFrame, frequent: np.ndarray, n: int, threshold: Fraction, run_parts: int = 600_000) -> DataFrame:
    """Rows ``(doc_id, part)`` that lead texts with a part in common together.

    Parts leave out the n-grams ``frequent``, where they can.

    They go straight to the shuffle that brings equal parts together; hashing
    the texts once more costs less than storing their parts.
    """
    common = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(frames):
        ids, held, size = [], [], 0
        for frame in frames:
            for doc, own in zip(frame["doc_id"], ngram_sets_of(frame["text"], n), strict=True):
                ids.append(doc)
                held.append(part_keys(own, common.value, threshold))
                size += len(held[-1])
                if size > run_parts:
                    yield met_parts(np.array(ids, np.int64), held)
                    ids, held, size = [], [], 0
        if held:
            yield met_parts(np.array(ids, np.int64), held)

    return texts.where("doc_id is not null").mapInPandas(run, "doc_id long, part long")


def join_blocks(members: DataFrame, n: int, threshold: Fraction, rows_per_side: int) -> DataFrame:
    """Links ``(a, b)`` between the texts of each block, as stars of what is connected per cell.

    A block of more than ``rows_per_side`` texts is cut into sides, and every
    two sides meet in a cell of their own, so a task holds two sides at most.
    """
    sizes = members.groupBy("block").agg(F.count("*").alias("size")).where(F.col("size") > rows_per_side)
    cut = (members.join(sizes, "block", "left")
           .withColumn("sides", F.coalesce(F.ceil(F.col("size") / rows_per_side), F.lit(1)).cast("int"))
           .withColumn("side", F.pmod(F.xxhash64("doc_id"), F.col("sides")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
           .select("doc_id", "text", "block", "side", F.least("side", "other").alias("low"),
                   F.greatest("side", "other").alias("high")))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        sets = list(ngram_sets_of(frame["text"], n))
        links, ids = Links(len(sets)), frame["doc_id"].tolist()
        for group in alike(sets, frame["side"].to_numpy(), threshold):
            trie = Trie(threshold)
            for i in sorted(group, key=lambda k: (len(sets[k]), ids[k])):
                for j in trie.search(sets[i], lambda j, i=i: links.root(i) == links.root(j)):
                    links.join(i, j)
                trie.add(sets[i], i)
        roots = [links.root(i) for i in range(len(sets))]
        least = pd.Series(ids).groupby(roots).transform("min")
        return pd.DataFrame({"a": ids, "b": least})[least != pd.Series(ids)].astype("int64")

    return cut.groupBy("block", "low", "high").applyInPandas(run, "a long, b long")


def link_near_copies(docs: DataFrame, n: int = 5, percent: int = 80, rows_per_side: int = 8000) -> DataFrame:
    """Rows ``(doc_id, n_shingles, component_id)``, one per row of ``docs``.

    Two texts link when the Jaccard similarity of their sets of ``n``-word
    shingles is ``percent`` / 100 or more; ``component_id`` is the smallest
    document id that links reach.  No link between different texts is missed.
    A null text or one without words links with nothing.  Rows that repeat a
    ``doc_id`` stay as they are; other columns are ignored.
    """
    threshold = Fraction(percent, 100)
    texts = docs.selectExpr("doc_id", "coalesce(text, '') as text")
    counted = staged(ngram_sets(texts, n), "ngram_sets")
    sets = counted.where("digest is not null")
    classes = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    own = sets.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    # Texts that share a part meet through the part's smallest document.
    parts = shared_parts(texts, common_ngrams(counted.where("digest is null"), sets.count()), n, threshold)
    smallest = F.first("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    near = parts.select("doc_id", smallest.alias("other")).where("other != doc_id").distinct()
    firsts = own.where("first is not null").select("doc_id", "first")
    candidates = (near.join(firsts, "doc_id").select(F.col("first").alias("a"), F.col("other").alias("doc_id"))
                  .join(firsts, "doc_id").select("a", F.col("first").alias("b")))
    blocks = components(candidates)
    blocks = blocks.select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
    members = texts.join(small_or_not(blocks), "doc_id")
    found = components(join_blocks(members, n, threshold, rows_per_side))
    return (own.join(found, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))
