"""Best-fit packing of token sequences by length patterns.

Every sequence holds a few pieces whose lengths add up to its capacity.  All
such **length patterns** are enumerated, non-negative least squares fits how
often each should be used to the histogram of piece lengths, the counts are
rounded, and best-fit packing places the pieces that remain.  All of this works
on the histogram, whose size the capacity bounds; only the final numbering of
pieces touches the data, as joins and windows on (length, bucket).
"""

from __future__ import annotations

import json
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import Encoder, byte_letters
from .common import small_or_not, staged

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: Cuts a text as ``bpe.BYTE_LEVEL_SPLIT`` does, without going back over letters already read.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class ByteTokenizer:
    """Token ids of whole texts under a byte-level vocabulary file (its JSON text).

    The ids of such a file are the ranks of its merges, which is all that the
    compiled encoder needs.  It keeps nothing of the texts it has seen, so a
    task takes the same memory whatever the corpus.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        to_byte = {c: b for b, c in enumerate(byte_letters())}
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in parsed["model"]["vocab"].items() if t not in added}
        self.spec = spec
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # about a million blanks in a row exceed the pattern's stack
            return np.frombuffer(Encoder(self.spec).encode_batch([text])[0], np.uint32)


@lru_cache(maxsize=1)
def tokenizer_for(spec: str) -> ByteTokenizer:
    return ByteTokenizer(spec)


def cut_documents(docs: DataFrame, spec: str, end_id: int = 0, capacity: int = 2048,
                  keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` and cut them into pieces of at most ``capacity`` tokens.

    ``spec`` is the JSON text of a byte-level vocabulary file.  Every document
    ends with ``end_id``.  A longer one is cut into full pieces, of which only
    the first may be shorter.  A null or empty text is the single token
    ``end_id``.  With ``keep_ids`` the pieces carry their token ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(frames):
        tokenizer = tokenizer_for(shared.value)
        for frame in frames:
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"], strict=True):
                ids = np.append(tokenizer.encode(text), np.uint32(end_id)).astype("<u4").tobytes()
                n = len(ids) // 4
                start, stop, piece = 0, (n - 1) % capacity + 1, 0
                while start < n:
                    own = ids[4 * start:4 * stop]
                    rows.append((doc, piece, start, stop - start, zlib.crc32(own), own)[:5 + keep_ids])
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + keep_ids])

    rows = docs.selectExpr("doc_id", "coalesce(text, '') as text")
    return rows.mapInPandas(run, PIECES + ", ids binary" * keep_ids)


def length_patterns(capacity: int, grid: int = 8) -> np.ndarray:
    """Lengths of up to three pieces that fill ``capacity`` exactly, 0 for none.

    Of three pieces, the shortest is a multiple of ``grid``, which keeps the
    patterns to tens of thousands and still covers every length.
    """
    found = [np.array([[0, 0, capacity]])]
    b = np.arange(1, capacity // 2 + 1)
    found.append(np.stack([0 * b, b, capacity - b], axis=1))
    for a in range(grid, capacity // 3 + 1, grid):
        b = np.arange(a, (capacity - a) // 2 + 1)
        found.append(np.stack([0 * b + a, b, capacity - a - b], axis=1))
    return np.concatenate(found)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern.

    Minimises the squared difference between the lengths that the patterns use
    and ``histogram`` by accelerated projected gradient steps.
    """
    def used(x):
        return sum(np.bincount(patterns[:, k], x, len(histogram)) for k in range(3)) * real

    real = np.arange(len(histogram)) > 0
    probe = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        probe = (used(probe) * real)[patterns].sum(axis=1)
        top = np.linalg.norm(probe)
        probe /= top
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        fresh = np.maximum(0, y - ((used(y) - histogram) * real)[patterns].sum(axis=1) / top)
        following = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y, x, t = fresh + (t - 1) / following * (fresh - x), fresh, following
    return x


def plan_sequences(histogram: np.ndarray, capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    Rows ``(length, rank, count, sequence, offset)``: of the pieces of
    ``length``, those numbered ``rank`` to ``rank + count - 1`` go to the
    sequences from ``sequence`` on, one each, at ``offset``.
    """
    patterns = length_patterns(capacity)
    stock = histogram.astype(np.int64).copy()
    wanted = np.diff(np.floor(np.cumsum(fit_counts(patterns, histogram.astype(float))) + 0.5), prepend=0).astype(np.int64)
    groups: list[tuple[list[int], int]] = []
    for i in np.argsort(-wanted, kind="stable")[:int((wanted > 0).sum())].tolist():
        lengths = [int(v) for v in patterns[i] if v]
        n = min(int(wanted[i]), *(int(stock[v]) // lengths.count(v) for v in lengths))
        if n > 0:
            groups.append((lengths, n))
            for v in lengths:
                stock[v] -= n
    # Best fit for the rest, longest first: into the fullest sequences with room.
    room: dict[int, list[tuple[list[int], int]]] = {}
    for length in range(capacity, 0, -1):
        left = int(stock[length])
        fits = length
        while left:
            while fits <= capacity and not room.get(fits):
                fits += 1
            if fits > capacity:
                per = min(left, capacity // length)
                n = left // per
                lengths = [length] * per
                room.setdefault(capacity - per * length, []).append((lengths, n))
                left -= n * per
                fits = length
                continue
            lengths, n = room[fits].pop()
            take = min(n, left)
            if take < n:
                room[fits].append((lengths, n - take))
            room.setdefault(fits - length, []).append(([*lengths, length], take))
            left -= take
    groups += [g for gs in room.values() for g in gs]
    given, rows, sequence = np.zeros(capacity + 1, dtype=np.int64), [], 0
    for lengths, n in groups:
        offset = 0
        for v in lengths:
            rows.append((v, int(given[v]), n, sequence, offset))
            given[v] += n
            offset += v
        sequence += n
    return pd.DataFrame(rows, columns=["length", "rank", "count", "sequence", "offset"]).sort_values(["length", "rank"])


def pack(pieces: DataFrame, capacity: int = 2048, rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with lengths from 1 to ``capacity``.

    Sequences are gapless from offset 0.  Pieces of one length are numbered
    within buckets by document, so a length that most pieces have is spread
    over many tasks.  Rows repeated in ``pieces`` are placed each; an empty
    table gives an empty result.
    """
    total = pieces.count()
    buckets = max(1, -(-total // rows_per_bucket))
    keyed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    counts = keyed.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most ``capacity`` rows
        histogram[r["length"]] = r["n"]
    plan = plan_sequences(histogram, capacity)

    plan["key"] = plan["length"] * (total + 1) + plan["rank"]
    shared = pieces.sparkSession.sparkContext.broadcast({c: plan[c].to_numpy() for c in plan})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        p = shared.value
        at = np.searchsorted(p["key"], length.to_numpy() * (total + 1) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": p["sequence"][at] + rank.to_numpy() - p["rank"][at], "offset": p["offset"][at]})

    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = (keyed.withColumn("nth", F.row_number().over(order)).join(firsts, ["length", "bucket"])
              .select(*pieces.columns, (F.col("first") + F.col("nth") - 1).alias("rank")))
    # Only two numbers a piece go to Python, not its other columns.
    return ranked.withColumn("placed", place("length", "rank")).select(*pieces.columns, "placed.*")


def pack_documents(docs: DataFrame, spec: str, end_id: int = 0, capacity: int = 2048,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack ``docs`` (columns ``doc_id`` and ``text``)."""
    pieces = cut_documents(docs, spec, end_id, capacity, keep_ids)
    if not keep_ids:
        return pack(staged(pieces, "packing"), capacity)
    # Token ids stay where they were written; only lengths are moved to find their places.
    pieces = staged(pieces.withColumn("row", F.monotonically_increasing_id()), "packing")
    places = staged(pack(pieces.drop("ids"), capacity).select("row", "sequence_id", "offset"), "packed_places")
    return pieces.join(small_or_not(places), "row").drop("row")
