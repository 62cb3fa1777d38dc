"""Near-duplicate vectors by a forest of random-projection trees.

Each tree cuts the space again and again at the median of a random projection.
A vector lives in one leaf per tree and also visits, as a query, the leaves
beyond every cut that it lies close to. Vectors of equal label that meet in a
leaf are compared by exact cosine; the links of all trees are united.

A pair is counted only in the first tree in which it meets, which each leaf can
work out from the projections alone. So leaves return one row per vector with
its number of new links and one connecting link, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.components import connected_components
from storeflow.llm.simhash import Groups
from storeflow.sources.sinks import cut_lineage

#: Vectors per leaf that the depth aims at, and rows that one task compares with as many others.
LEAF_ROWS, BLOCK_ROWS = 512, 4096
#: Most vectors read to place the cuts; all vectors are dealt into leaves.
SAMPLE_ROWS = 20_000
#: Levels with a cut for each node; below, where a sample has too few vectors, all nodes of a level share one.
PLACED = 12
#: Part of the usual distance between the projections of two linked vectors within which a vector visits both sides of a cut.
SPILL = 0.8
SEED = 7


def packed(vector: Column) -> Column:
    """A numeric array as little-endian doubles; null where it has no
    direction: null or zero vectors, null or non-finite components."""
    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False))
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype("<f8")
        rows = np.split(values, ends[:-1]) if len(ends) else []
        return pa.array([(v + 0.0).tobytes() if np.isfinite(v).all() and v.any() else None for v in rows], pa.binary())

    return pack(vector.cast("array<double>"))


class Forest:
    """Random directions, one per level of each tree, and each node's cut."""

    def __init__(self, sample: list[bytes], trees: int, depth: int, margin: float):
        width = max((len(v) // 8 for v in sample), default=1)
        directions = np.random.default_rng(SEED).normal(size=(width, trees * depth))
        self.directions = directions / np.maximum(np.linalg.norm(directions, axis=0), 1e-12)
        self.trees, self.depth, self.margin = trees, depth, margin
        sides = [self.project(_matrix([v])) for v in sample]
        points = np.concatenate(sides) if sides else np.zeros((1, trees, depth))
        self.middle = np.round(np.median(points, axis=0), 7) + 5e-8
        placed = min(depth, PLACED)
        levels = np.repeat(np.arange(placed), 2 ** np.arange(placed))
        self.cuts = self.middle[:, levels]
        for t in range(trees):
            node = np.zeros(len(points), int)
            for level in range(placed):
                for n in np.unique(node):
                    self.cuts[t, n] = np.round(np.median(points[node == n, t, level]), 7) + 5e-8
                node = 2 * node + 1 + (points[:, t, level] > self.cuts[t, node])

    def cut(self, tree: int, level: int, node: np.ndarray) -> np.ndarray:
        """Where each node of a level is cut."""
        return self.cuts[tree, node] if level < PLACED else np.full(len(node), self.middle[tree, level])

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Positions along every direction, ``[row, tree, level]``, rounded so
        that each task finds the same side of a cut."""
        width = min(vectors.shape[1], len(self.directions))
        units = vectors[:, :width] / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.round(units @ self.directions[:width], 7).reshape(-1, self.trees, self.depth)

    def leaves(self, points: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, leaf, whether it lives there)``, queries included."""
        rows, node, lives = np.arange(len(points)), np.zeros(len(points), int), np.ones(len(points), bool)
        for level in range(self.depth):
            past = points[rows, tree, level] - self.cut(tree, level, node)
            near = np.abs(past) <= self.margin
            node = np.concatenate([2 * node + 1 + (past > 0), (2 * node + 1 + (past <= 0))[near]])
            rows, lives = np.concatenate([rows, rows[near]]), np.concatenate([lives, np.zeros(near.sum(), bool)])
        return rows, node, lives

    def visits(self, points: np.ndarray, tree: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each row of ``a`` reaches the leaf where its partner in ``b`` lives."""
        node, reached = np.zeros(len(a), int), np.ones(len(a), bool)
        for level in range(self.depth):
            cut = self.cut(tree, level, node)
            own, other = points[a, tree, level], points[b, tree, level] > cut
            reached &= ((own > cut) == other) | (np.abs(own - cut) <= self.margin)
            node = 2 * node + 1 + other
        return reached


def _matrix(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def _compare(table: pa.Table, forest: Forest, min_cosine: float) -> pa.Table:
    """New links of one leaf, or of two blocks of a large leaf."""
    vectors, ids, size = _matrix(table["vector"].to_pylist()), table["id"].to_numpy(), table["size"].to_numpy()
    tree, lives = table["tree"][0].as_py(), table["lives"].to_numpy()
    asks, answers = np.flatnonzero(table["asks"].to_numpy()), np.flatnonzero(table["answers"].to_numpy())
    points, norms = forest.project(vectors), np.linalg.norm(vectors, axis=1)
    groups, links = Groups(len(ids)), np.zeros(len(ids), np.int64)
    for at in range(0, len(asks), 256):
        some = asks[at:at + 256]
        cosine = (vectors[some] @ vectors[answers].T) / norms[some][:, None] / norms[answers][None, :]
        i, j = np.nonzero(cosine >= min_cosine)
        i, j = some[i], answers[j]
        new = ids[i] != ids[j]
        i, j = i[new], j[new]
        for earlier in range(tree):
            new = ~(forest.visits(points, earlier, i, j) | forest.visits(points, earlier, j, i))
            i, j = i[new], j[new]
        # A pair that meets in both its leaves counts where the smaller id lives.
        new = lives[j] | (ids[i] < ids[j]) | ~forest.visits(points, tree, i, j)
        i, j = i[new], j[new]
        np.add.at(links, i, size[j])
        queries = ~lives[j]  # two that live here find each other from either end
        np.add.at(links, j[queries], size[i[queries]])
        groups.join(i, j)
    found = np.flatnonzero((links > 0) | (groups.label != np.arange(len(ids))))
    return pa.table({"id": ids[found], "links": links[found], "root": ids[groups.label[found]]})


def embedding_groups(embeddings: DataFrame, min_cosine: float = 0.98, trees: int = 6, spill: float = SPILL,
                     id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label") -> DataFrame:
    """``(<id_column>, n_links, component_id, kept)`` for every row.

    Two vectors of equal, non-null label and equal length are linked when their
    cosine is at least ``min_cosine``. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the row that stands for its group. Null and zero vectors and
    those with null or non-finite components link with nothing. Equal vectors
    are searched once and count as often as they occur; a repeated row is a
    further vector. More trees or more ``spill`` find more of the links; none
    is ever reported below the threshold.
    """
    spark = embeddings.sparkSession
    rows = cut_lineage(spark, embeddings.select(
        F.col(id_column).alias("vec"), F.col(label_column).alias("label"), packed(F.col(vector_column)).alias("vector")),
        "vectors")
    able = rows.where("label is not null and vector is not null and vec is not null")
    distinct = cut_lineage(spark, able.groupBy("label", "vector").agg(F.min("vec").alias("id"), F.count("*").alias("size")),
                           "distinct-vectors")
    total = distinct.count()
    depth = max(1, int(np.ceil(np.log2(max(total, 1) / LEAF_ROWS))))
    order = F.pmod(F.xxhash64("vector"), F.lit(1 << 20))
    sample = distinct.where(order <= (1 << 20) * min(1.0, SAMPLE_ROWS / max(total, 1))).select("vector") \
        .limit(2 * SAMPLE_ROWS).toPandas()["vector"]
    width = max((len(v) // 8 for v in sample), default=1)
    margin = spill * np.sqrt((2 - 2 * min_cosine) / width)  # a random direction sees this part of the distance
    forest = Forest([bytes(v) for v in sample], trees, depth, margin)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            width = pc.binary_length(whole["vector"]).to_numpy(zero_copy_only=False)
            for w in np.unique(width):
                batch = whole.take(pa.array(np.flatnonzero(width == w)))
                points = forest.project(_matrix(batch["vector"].to_pylist()))
                for tree in range(trees):
                    at, leaf, lives = forest.leaves(points, tree)
                    out = batch.take(pa.array(at))
                    yield pa.record_batch(
                        [*out.columns, np.full(len(at), tree, np.int32), leaf.astype(np.int32),
                         np.full(len(at), w, np.int32), lives], [*out.schema.names, "tree", "leaf", "width", "lives"])

    key = ["label", "tree", "leaf", "width"]
    dealt = distinct.mapInArrow(deal, f"label {dict(rows.dtypes)['label']}, vector binary, id long, size long, "
                                      "tree int, leaf int, width int, lives boolean")
    blocks = dealt.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    side = lambda ask, answer, asks, answers: F.struct(
        ask.alias("ask"), answer.alias("answer"), F.lit(asks).alias("asks"), F.lit(answers).alias("answers"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # A leaf of one block compares its vectors in one task; of a larger one, each two blocks meet in a task.
    tasks = F.when((F.col("blocks") == 1) & F.col("lives"), F.array(side(F.lit(0), F.lit(0), True, True))) \
        .when(F.col("lives"), F.concat(F.transform(every, lambda b: side(own, b, True, False)),
                                       F.transform(every, lambda b: side(b, own, False, True)))) \
        .otherwise(F.transform(every, lambda b: side(b, own, False, True)))
    placed = dealt.join(blocks, key).select("*", F.inline(tasks))
    found = cut_lineage(spark, placed.groupBy(*key, "ask", "answer").applyInArrow(
        lambda table: _compare(table, forest, min_cosine), "id long, links long, root long"), "vector-links")

    groups = connected_components(found.select("id", "root")).withColumnsRenamed({"node": "id"})
    counted = distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left") \
        .join(groups, "id", "left").select(
            "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("links"),
            F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec")
    return rows.join(counted, ["label", "vector"], "left").select(
        F.col("vec").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec") == component).alias("kept"))
