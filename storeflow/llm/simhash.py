"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint is the bitwise majority of its word shingles' hashes.
Distinct fingerprints are dealt into shards by a vantage-point tree fitted on a
bounded sample: each inner node asks whether a fingerprint lies within a radius
of the node's vantage point. A fingerprint whose distance to that radius is at
most the link distance also visits the other side as a query (the triangle
inequality bounds where its partners can be), so every pair in reach meets in
exactly one shard. Inside a shard the same splitting goes on down to blocks that
are compared directly.

Shards return a spanning set of links, not all pairs, so large groups of near
copies stay linear in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.components import connected_components
from storeflow.sources.sinks import cut_lineage

#: Distinct fingerprints that a shard holds on average, and sampled ones per shard that place the splits.
SHARD_ROWS, SAMPLE_PER_SHARD = 16_384, 48
#: Below this many fingerprints a shard compares directly instead of splitting on.
BLOCK = 192
SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint_of(text: bytes | None, words: int = 3) -> int:
    """Majority of the shingles' XXH64 hashes, bit by bit; 0 without words."""
    found = text.translate(LOWER).split() if text else []  # bytes.split() splits at space and \t to \r
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = [0, *ends[:max(0, len(found) - words)].tolist()]
    stops = (ends[min(words, len(found)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops)], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)  # 64 counters of one byte per hash
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0).view(np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def simhash(text: Column, words: int = 3) -> Column:
    """The fingerprint of a text column as a long with the same 64 bits."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return of(text.cast("binary"))


class Tree:
    """Vantage points and radii; leaves are numbered shards."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.n_leaves = 0
        self.root = self._fit(np.unique(sample), leaves, np.random.default_rng(SEED))

    def _fit(self, sample: np.ndarray, leaves: int, rng):
        split = _split(sample, rng) if leaves > 1 else None
        if split is None:
            self.n_leaves += 1
            return self.n_leaves - 1
        point, radius, inside = split
        return (point, radius, self._fit(sample[inside], leaves // 2, rng),
                self._fit(sample[~inside], leaves - leaves // 2, rng))

    def route(self, prints: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, bool]]:
        """``(shard, positions in prints, whether they live there or only query it)``."""
        todo = [(self.root, np.arange(len(prints)), np.arange(0))]
        while todo:
            node, home, query = todo.pop()
            if not isinstance(node, tuple):
                yield from ((node, rows, lives) for rows, lives in ((home, True), (query, False)) if len(rows))
                continue
            point, radius, inner, outer = node
            (h_in, q_in), (h_out, q_out) = _parts(prints, home, query, point, radius, reach)
            todo += [(inner, h_in, q_in), (outer, h_out, q_out)]


def _split(prints: np.ndarray, rng):
    """The vantage point among a few candidates that spreads the distances
    most, its median radius and who lies within; None if nothing separates."""
    best = None
    for point in prints[rng.integers(0, len(prints), 6)] if len(prints) > 1 else ():
        far = np.bitwise_count(prints ^ point)
        if best is None or far.std() > best[2]:
            best = point, far, far.std()
    if best is None or not best[2]:
        return None
    radius = min(int(np.median(best[1])), int(best[1].max()) - 1)
    return best[0], radius, best[1] <= radius


def _parts(prints, home, query, point, radius, reach):
    """Rows and queries of the inner and the outer side. Of a pair that the
    node separates, only the inner one crosses over, so pairs meet once."""
    far = np.bitwise_count(prints[home] ^ point).astype(int)
    asked = np.bitwise_count(prints[query] ^ point).astype(int)
    inside = far <= radius
    return ((home[inside], query[asked - reach <= radius]),
            (home[~inside], np.concatenate([query[asked + reach > radius], home[inside & (far + reach > radius)]])))


class Groups:
    """Smallest-position labels of linked rows, joined in arrays of pairs."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        label = self.label
        while len(a):
            x, y = label[a], label[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := label[label], label):
                label[:] = up


def link_close(prints: np.ndarray, home: np.ndarray, query: np.ndarray, reach: int) -> Groups:
    """Join every two of ``home``, and every one of ``home`` with one of
    ``query``, that differ in at most ``reach`` bits."""
    groups, rng, todo = Groups(len(prints)), np.random.default_rng(SEED), [(home, query)]
    while todo:
        home, query = todo.pop()
        if not len(home) or len(home) + len(query) < 2:
            continue
        split = _split(prints[home], rng) if len(home) > BLOCK else None
        if split:
            inner, outer = _parts(prints, home, query, split[0], split[1], reach)
            if len(outer[0]) + len(outer[1]) < 0.95 * (len(home) + len(query)):
                todo += [inner, outer]
                continue
        everyone = np.concatenate([home, query])
        for at in range(0, len(home), BLOCK):
            rows = home[at:at + BLOCK]
            i, j = np.nonzero(np.bitwise_count(prints[rows][:, None] ^ prints[everyone[at:]][None, :]) <= reach)
            groups.join(rows[i], everyone[at:][j])
    return groups


def close_links(prints: DataFrame, reach: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``reach`` bits of
    each other, directly or over others. ``prints`` has one distinct long column."""
    (name,) = prints.columns
    total = prints.count()
    shards = max(1, -(-total // SHARD_ROWS))
    wanted = shards * SAMPLE_PER_SHARD
    order = F.pmod(F.xxhash64(name), F.lit(1 << 20))
    sample = prints.where(order <= (1 << 20) * min(1.0, 1.2 * wanted / max(total, 1))).limit(2 * wanted).toPandas()[name]
    tree = Tree(sample.to_numpy(np.int64).view(np.uint64), shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, rows, lives in tree.route(bits, reach):
                yield pa.record_batch([np.full(len(rows), shard), bits[rows].view(np.int64), np.full(len(rows), lives)],
                                      ["shard", "bits", "lives"])

    def compare(table: pa.Table) -> pa.Table:
        bits = table["bits"].to_numpy().view(np.uint64)
        lives = table["lives"].to_numpy()
        label = link_close(bits, np.flatnonzero(lives), np.flatnonzero(~lives), reach).label
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": bits[linked].view(np.int64), "b": bits[label[linked]].view(np.int64)})

    return (prints.mapInArrow(deal, "shard long, bits long, lives boolean")
            .groupBy("shard").applyInArrow(compare, "a long, b long"))


def simhash_groups(documents: DataFrame, words: int = 3, max_bits: int = 3,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, fingerprint, component_id)`` for every row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links. ``fingerprint``
    is 16 lowercase hex digits. A text that is null or without words has
    fingerprint zero and links like any other; a text with fewer words than a
    shingle is one shingle. Repeated rows stay and share a component. An empty
    table gives an empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    marked = cut_lineage(spark, documents.select(
        F.col(id_column).alias("id"), simhash(F.col(text_column), words).alias("bits")), "fingerprints")
    groups = connected_components(close_links(marked.select("bits").distinct(), max_bits))
    placed = marked.join(groups.withColumnRenamed("node", "bits"), "bits", "left") \
        .select("id", "bits", F.coalesce("component", "bits").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    return placed.join(smallest, "component").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
