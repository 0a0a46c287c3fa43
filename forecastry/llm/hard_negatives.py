"""Hard negatives for contrastive training, by exact scores from subset-sum tables.

Components are rounded down to integers and stored as bit planes, eight
dimensions to a byte.  Every group of eight dimensions gets a table with an
anchor's sum over each of the 256 subsets of the group, so a candidate's byte is
an index into it, and its whole inner product is a few look-ups, shifted by
plane and added (the method of the four Russians).  All sums are integers: no
score is approximate.

Anchors meet all candidates in blocks.  A pair costs tens of nanoseconds to score
and a fortieth of a byte to ship, so the scoring and not the shuffle sets the time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

LEAST = np.iinfo(np.int64).min


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Integers ``(rows, dims)`` as bytes ``(rows, planes, groups)`` in two's complement, the sign plane last."""
    planes = 1 + max(int(values.max(initial=0)).bit_length(), int(~values.min(initial=0)).bit_length())
    bits = values[:, None, :] >> np.arange(planes)[:, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def from_planes(planes: np.ndarray, dims: int) -> np.ndarray:
    bits = np.unpackbits(planes, axis=2, count=dims, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(planes.shape[1])
    weights[-1] *= -1
    return np.einsum("rpd,p->rd", bits, weights)


def stacked(rows: pd.Series, dims: int) -> np.ndarray:
    """Stored planes of many vectors; those with fewer planes repeat their sign."""
    groups = -(-dims // 8)
    widths = rows.str.len().to_numpy() // groups
    out = np.empty((len(rows), widths.max(), groups), np.uint8)
    for width in np.unique(widths):
        own = np.frombuffer(b"".join(rows[widths == width]), np.uint8).reshape(-1, width, groups)
        out[widths == width, :width] = own
        out[widths == width, width:] = own[:, -1:]
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``(groups, 256, anchors)``: each anchor's sum over every subset of eight dimensions."""
    n, dims = anchors.shape
    groups = -(-dims // 8)
    by_bit = np.zeros((groups * 8, n), np.int64)
    by_bit[:dims] = anchors.T
    by_bit = by_bit.reshape(groups, 8, n)
    table = np.zeros((groups, 256, n), np.int64)
    for i in range(8):
        table[:, 1 << i:2 << i] = table[:, :1 << i] + by_bit[:, i, None]
    return table


def scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products ``(candidates, anchors)``: look-ups added from the sign plane down, doubling in between."""
    total = np.zeros((len(planes), table.shape[2]), np.int64)
    for plane in range(planes.shape[1] - 1, -1, -1):
        total <<= 1
        for group in range(len(table)):
            total += table[group][planes[:, plane, group]]
        if plane == planes.shape[1] - 1:
            np.negative(total, out=total)
    return total


def leaders(scored: np.ndarray, allowed: np.ndarray, k: int):
    """``(anchor, candidate)`` places of each anchor's ``k`` best allowed candidates, the first of equals."""
    left = np.where(allowed, scored, LEAST)
    anchors = np.arange(len(left))
    for _ in range(min(k, left.shape[1])):
        best = left.argmax(axis=1)
        found = left[anchors, best] > LEAST
        yield anchors[found], best[found]
        left[anchors, best] = LEAST


def packed(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows ``(vec_id, label, dims, planes)`` of the vectors that take part."""
    sound = vectors.where(f"""vec_id is not null and label is not null and size(embedding) > 0 and forall(embedding, v ->
        v is not null and not isnan(v) and abs(double(v)) * {scale} < sqrt(pow(2, 62) / size(embedding)) - 1)""")

    def run(frames):
        for frame in frames:
            for dims, rows in frame.groupby(frame["embedding"].str.len()):
                values = np.floor(np.stack(rows["embedding"]).astype(np.float64) * scale).astype(np.int64)
                yield pd.DataFrame({"vec_id": rows["vec_id"], "label": rows["label"], "dims": dims,
                                    "planes": [x.tobytes() for x in bit_planes(values)]})

    rows = sound.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").mapInPandas(
        run, "vec_id long, label long, dims int, planes binary")
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "dims", "planes")).alias("row")).select("vec_id", "row.*")


def every(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def best_in_blocks(anchors: DataFrame, candidates: DataFrame, sides: tuple[int, int], k: int, negatives: tuple[int, int] | None,
                   step: int = 128) -> DataFrame:
    """Rows ``(anchor_id, positive_id, positive_score, vec_id, score)``, the ``k`` best of every anchor and block.

    Without ``negatives`` these are rows of the anchor's label.  With it, they are rows of other labels for
    each of the anchor's ``positives``, with a score between those two percentages of the positive's.
    """
    keys = ["dims", "chunk", "block"]
    chunks, blocks = sides
    right = candidates.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).alias("chunk"),
                              every(blocks).alias("block"))
    left = anchors.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                          every(chunks).alias("chunk"))

    def run(mine: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({c: np.empty(0, np.int64) for c in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")})]
        if len(mine) and len(others):
            others = others.sort_values("vec_id")
            dims = int(mine["dims"].iloc[0])
            planes, values = stacked(others["planes"], dims), from_planes(stacked(mine["planes"], dims), dims)
            ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
            for at in range(0, len(mine), step):
                own = mine.iloc[at:at + step]
                anchor_ids = own["vec_id"].to_numpy()
                scored = np.ascontiguousarray(scores(subset_sums(values[at:at + step]), planes).T)
                same = own["label"].to_numpy()[:, None] == labels
                if negatives is None:
                    wanted = [(np.zeros(len(own), np.int64),) * 2 + (same & (anchor_ids[:, None] != ids),)]
                else:
                    lists, wanted = own["positives"].tolist(), []
                    for nth in range(max(map(len, lists))):
                        has = np.array([len(x) > nth for x in lists])
                        partner, score = (np.array([x[nth][f] if len(x) > nth else 0 for x in lists], np.int64) for f in ("vec_id", "score"))
                        low, high = (-(-share * score // 100) if up else share * score // 100
                                     for share, up in zip(negatives, (True, False), strict=True))
                        wanted.append((partner, score, ~same & has[:, None] & (scored >= low[:, None]) & (scored <= high[:, None])))
                for partner, score, allowed in wanted:
                    for a, c in leaders(scored, allowed, k):
                        out.append(pd.DataFrame({"anchor_id": anchor_ids[a], "positive_id": partner[a], "positive_score": score[a],
                                                 "vec_id": ids[c], "score": scored[a, c]}))
        return pd.concat(out)

    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(
        run, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, between: tuple[int, int] = (50, 95),
                   scale: int = 256, rows_per_chunk: int = 4096, anchors_per_block: int = 16384) -> DataFrame:
    """Rows ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has the columns ``vec_id``, ``label`` and ``embedding``; rows for which ``is_anchor`` holds are
    anchors.  A score is the inner product of the components times ``scale``, rounded down.  An anchor's
    positives are its ``positives`` best other rows of the same label; for each of them, the ``negatives`` best
    rows of other labels follow whose score lies ``between`` these percentages of the positive's.  Equal scores
    are ordered by ``vec_id``.

    Rows take no part if the id, the label, the vector or one of its components is null, if the vector is empty,
    or if a component is not finite or so large that scores could leave 64 bits.  Vectors with different numbers
    of dimensions do not meet.  Of rows that share an id, one takes part, that with the smallest label first.
    An anchor without positives or without negatives in range has no rows.
    """
    rows = staged(packed(vectors, scale), "packed_vectors")
    anchors = staged(rows.where(is_anchor), "anchors")
    sides = -(-rows.count() // rows_per_chunk) or 1, -(-anchors.count() // anchors_per_block) or 1
    near = staged(best_in_blocks(anchors, rows, sides, positives, None), "positives")
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    return best_in_blocks(anchors.join(lists, "vec_id"), rows, sides, negatives, between).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
