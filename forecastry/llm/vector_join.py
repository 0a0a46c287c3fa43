"""Exact cosine self-join of embeddings by a subspace pigeonhole.

Two unit vectors with cosine ``t`` or more lie within a squared distance of
``2 - 2 t``.  Vectors are rotated and split into blocks of few dimensions, and
each block gets its share of that distance: by the pigeonhole principle, a
linked pair is within the budget in at least one block.  Each block is joined
by range on a grid, and the pairs found are verified exactly on whole vectors.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import components, staged


@lru_cache(maxsize=8)
def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation, which spreads distance evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def block_edges(dims: int, blocks: int) -> list[int]:
    return np.linspace(0, dims, min(blocks, dims) + 1).astype(int).tolist()


def grid_cells(vectors: DataFrame, threshold: float, blocks: int) -> DataFrame:
    """Each distinct vector in the grid cells of its blocks where partners can be.

    A block's first coordinate is cut into strips as wide as the block's reach.
    A vector goes to its own strip and the one below, so any two vectors in
    reach share the lower one of their strips.
    """
    def run(frames):
        for frame in frames:
            out = []
            for dims, group in frame.groupby(frame["embedding"].str.len()):
                x = np.stack(group["embedding"]).astype(np.float64)
                y = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ rotation(dims)
                edges = block_edges(dims, blocks)
                for b, (lo, hi) in enumerate(zip(edges, edges[1:])):
                    reach = np.sqrt((2 - 2 * threshold) * (hi - lo) / dims) + 1e-9
                    strip = np.floor(y[:, lo] / reach).astype(int)
                    for down in (0, 1):
                        out.append(pd.DataFrame({
                            "label": group["label"], "dims": dims, "block": b, "cell": strip - down, "strip": strip,
                            "vec_id": group["vec_id"], "copies": group["copies"],
                            "x": [v.tobytes() for v in x], "y": [v.tobytes() for v in y]}))
            if out:
                yield pd.concat(out)

    return vectors.mapInPandas(run, "label int, dims int, block int, cell int, strip int, vec_id long, copies long, "
                                    "x binary, y binary")


def join_cells(cells: DataFrame, threshold: float, blocks: int, rows_per_side: int) -> DataFrame:
    """Rows ``(vec_id, links, least)`` of what each cell finds.

    ``links`` counts linked vectors with their copies.  A pair counts only in
    the block where it is closest and in its lower strip, so once in all.
    ``least`` is the smallest id connected within the cell.  A cell with more
    than ``rows_per_side`` vectors is cut into sides that meet two by two.
    """
    keys = ["label", "dims", "block", "cell"]
    sizes = cells.groupBy(keys).agg(F.ceil(F.count("*") / rows_per_side).cast("int").alias("sides"))
    cut = (cells.join(sizes, keys).withColumn("side", F.pmod(F.xxhash64("vec_id"), F.col("sides")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
           .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
           .drop("other", "sides"))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        dims, block, cell = (int(frame[k].iloc[0]) for k in ("dims", "block", "cell"))
        low, high = int(frame["low"].iloc[0]), int(frame["high"].iloc[0])
        edges = block_edges(dims, blocks)
        lo, hi = edges[block], edges[block + 1]
        x, y = (np.frombuffer(b"".join(frame[k]), np.float64).reshape(-1, dims) for k in "xy")
        norm = np.linalg.norm(x, axis=1)
        part = y[:, lo:hi].astype(np.float32)
        square = (part * part).sum(axis=1)
        budget = (2 - 2 * threshold) * (hi - lo) / dims + 1e-5
        side, strip = frame["side"].to_numpy(), frame["strip"].to_numpy()
        ids, copies = frame["vec_id"].to_numpy(), frame["copies"].to_numpy()
        links, least = np.zeros(len(ids), np.int64), ids.copy()
        pairs = []
        for at in range(0, len(ids), 512):
            near = square[at:at + 512, None] + square[None, at:] - 2 * part[at:at + 512] @ part[at:].T <= budget
            i, j = np.nonzero(np.triu(near, 1))
            i, j = i + at, j + at
            real = (np.minimum(strip[i], strip[j]) == cell) & ((low == high) | (side[i] != side[j]))
            i, j = i[real], j[real]
            for s in range(0, len(i), 100_000):
                a, b = i[s:s + 100_000], j[s:s + 100_000]
                linked = (x[a] * x[b]).sum(axis=1) / (norm[a] * norm[b]) >= threshold
                a, b = a[linked], b[linked]
                apart = np.add.reduceat((y[a] - y[b]) ** 2, edges[:-1], axis=1) / np.diff(edges)
                own = apart.argmin(axis=1) == block
                pairs.append((a[own], b[own]))
        if pairs:
            a, b = (np.concatenate(p) for p in zip(*pairs))
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            while True:  # spread the smallest id along the links
                before = least.copy()
                np.minimum.at(least, a, least[b])
                np.minimum.at(least, b, least[a])
                if (before == least).all():
                    break
        found = links > 0
        return pd.DataFrame({"vec_id": ids[found], "links": links[found], "least": least[found]})

    return cut.groupBy(*keys, "low", "high").applyInPandas(run, "vec_id long, links long, least long")


def link_vectors(vectors: DataFrame, threshold: float = 0.93, blocks: int = 4, rows_per_side: int = 4000) -> DataFrame:
    """Rows ``(vec_id, n_links, component_id)``, one per row of ``vectors``.

    Vectors with the same ``label`` and number of dimensions link when their
    cosine in double precision is ``threshold`` or more.  A null label and a
    vector that is null, empty, zero or holds a null, NaN or infinite component
    link with nothing.  Equal vectors are compared once and count as many times
    as they occur.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    sound = rows.where("""label is not null and size(embedding) > 0 and exists(embedding, v -> v != 0)
        and forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))""")
    classes = sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = staged(classes, "vector_classes")
    cells = grid_cells(classes.withColumnRenamed("first", "vec_id"), threshold, blocks)
    found = staged(join_cells(staged(cells, "vector_cells"), threshold, blocks, rows_per_side), "vector_links")
    total = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    per_class = (classes.join(total, "first", "left").join(joined, F.col("first") == F.col("node"), "left")
                 .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "first").alias("component_id")))
    return (rows.join(per_class, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
