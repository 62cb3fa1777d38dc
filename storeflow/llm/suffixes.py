"""Removal of passages that occur twice, by suffix arrays.

Every byte string of the given length is dealt by an anchor: the one of its
128-byte substrings with the smallest hash. Equal strings have equal anchors, so
only strings whose anchor occurs twice can repeat, and they meet in one shard.
Strings next to each other mostly share their anchor and travel as one segment;
equal segments travel once.

A shard sorts its suffixes by Larsson and Sadakane's refinement and measures
common prefixes of neighbours by Kasai's rule. A shard with too many different
segments is cut into blocks, each with a suffix array of its own, in which the
strings of the other blocks are found by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.sources.sinks import cut_lineage

#: Bytes of an anchor, a power of two, and bytes of segments that one suffix array holds on average.
ANCHOR, SHARD_BYTES = 128, 2 << 20
#: Positions of a text that are hashed at once; longer texts are read in pieces that overlap.
PIECE = 1 << 20
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, except the last seven, as numbers."""
    return np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))


def segments(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """``(anchor, start, count)``: the strings of ``length`` bytes from ``count``
    successive positions have the same anchor."""
    window = length - ANCHOR + 1
    for base in range(0, len(text) - length + 1, PIECE):
        hashes = _words(np.frombuffer(text[base:base + PIECE + length - 1], np.uint8)) * ODD[0]
        size = 8
        while size < ANCHOR:  # from the hashes of both halves
            hashes = (hashes[:-size] ^ (hashes[:-size] >> np.uint64(31))) * ODD[1] + hashes[size:]
            size *= 2
        hashes = (hashes ^ (hashes >> np.uint64(29))) * ODD[2]
        # The position in the low bits makes the leftmost of equal hashes the smallest.
        low = np.uint64((1 << 21) - 1)
        marked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        rows = np.concatenate([marked, np.full(-len(marked) % window, ~np.uint64(0))]).reshape(-1, window)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(hashes) - window + 1
        least = np.minimum(behind[:n], ahead[window - 1:window - 1 + n])
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        anchors = hashes[(least[starts] & low).astype(int)].view(np.int64)
        yield from zip(anchors.tolist(), (starts + base).tolist(), np.diff(np.append(starts, n)).tolist())


def suffix_array(text: np.ndarray, order: int) -> np.ndarray:
    """Positions sorted by the ``order`` bytes from there on; ``text`` ends in at least that many spare bytes.

    Sorts by eight bytes, then refines what is still tied by the rank of the
    position as far ahead as the order known so far. Ties stay in text order.
    """
    n = len(text) - order
    key = _words(text)[:n].byteswap()
    places = np.argsort(key, kind="stable")
    key = key[places]
    first = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.zeros(len(text), np.int64)
    rank[places] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    known = 8
    while known < order:
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            break
        step = min(known, order - known)
        at = places[tied]
        key = rank[at] << 32 | rank[at + step]
        turn = np.argsort(key, kind="stable")
        key, at = key[turn], at[turn]
        places[tied] = at
        first[tied] = starts = np.concatenate([[True], key[1:] != key[:-1]])
        rank[at] = tied[np.maximum.accumulate(np.where(starts, np.arange(len(tied)), 0))]
        known += step
    return places


def common_prefixes(text: np.ndarray, other: np.ndarray, begins: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """For each position of the runs ``begins`` to ``begins + counts``, how many
    bytes up to ``most`` it shares with ``other[position]`` (-1: none).

    By Kasai's rule a position shares one byte less than the one before it, if
    their partners also follow each other; so each run carries its length on.
    The runs go in step.
    """
    words, shared = _words(text), np.zeros(len(other), np.int32)
    carried, last = np.zeros(len(begins), np.int64), np.full(len(begins), -2)
    order = np.argsort(-counts)
    begins, counts = begins[order], counts[order]
    for step in range(int(counts[0]) if len(counts) else 0):
        live = np.searchsorted(-counts, -step, "left")  # runs longer than step
        at = begins[:live] + step
        partner = other[at]
        now = np.where(partner == last[:live] + 1, np.maximum(carried[:live] - 1, 0), 0)
        open_ = np.flatnonzero((partner >= 0) & (now < most))
        while len(open_):
            differ = words[at[open_] + now[open_]] ^ words[partner[open_] + now[open_]]
            lowest = differ & (~differ + np.uint64(1))
            same = np.where(differ == 0, 8, np.log2(np.maximum(lowest, np.uint64(1)).astype(float)).astype(np.int64) // 8)
            now[open_] += same
            open_ = open_[(same == 8) & (now[open_] < most)]
        carried[:live], last[:live] = now, partner
        shared[at] = np.minimum(now, most)
    return shared


class Block:
    """Different segments with their suffix array. ``counts`` are the strings that begin in each."""

    def __init__(self, bodies: list[bytes], counts: np.ndarray, length: int):
        self.length, self.counts = length, counts
        self.text = np.frombuffer(b"".join(bodies) + b"\0" * (length + 8), np.uint8)
        self.begins = np.cumsum([0, *map(len, bodies)])[:-1]
        starts = np.zeros(len(self.text), bool)
        for at, n in zip(self.begins.tolist(), counts.tolist()):
            starts[at:at + n] = True
        places = suffix_array(self.text, length)
        self.places = places[starts[places]]

    def repeats(self) -> np.ndarray:
        """Whether the string at each position also begins elsewhere in the block."""
        before = np.full(len(self.text), -1)
        before[self.places[1:]] = self.places[:-1]
        shared = common_prefixes(self.text, before, self.begins, self.counts, self.length)
        same = shared[self.places] >= self.length
        out = np.zeros(len(self.text), bool)
        out[self.places] = same | np.append(same[1:], False)
        return out

    def found_in(self, other: Block) -> np.ndarray:
        """Whether the string at each position begins anywhere in ``other``."""
        low, high = np.zeros(len(self.places), np.int64), np.full(len(self.places), len(other.places))
        mine, theirs = _words(self.text), _words(other.text)
        out = np.zeros(len(self.text), bool)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            a, b = self.places[open_], other.places[middle]
            less, tied = np.zeros(len(open_), bool), np.arange(len(open_))
            for at in [*range(0, self.length - 8, 8), self.length - 8]:
                x, y = mine[a[tied] + at].byteswap(), theirs[b[tied] + at].byteswap()
                less[tied] = y < x
                tied = tied[x == y]
            out[a[tied]] = True
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
            high[open_[tied]] = low[open_[tied]]
        return out


def _repeated(table: pa.Table, length: int) -> pa.Table:
    """Which strings of a shard's segments repeat, as runs ``start, stop`` per
    segment. With two blocks, those of either that the other has."""
    parts = []
    for block in sorted(set(table["block"].to_pylist())):
        rows = table.filter(pc.equal(table["block"], block))
        parts.append((rows, Block(rows["body"].to_pylist(), rows["count"].to_numpy(), length)))
    if len(parts) == 1:
        own = [(*parts[0], parts[0][1].repeats())] if table["own"][0].as_py() else []
    else:
        (a, x), (b, y) = parts
        own = [(a, x, x.found_in(y)), (b, y, y.found_in(x))]
    anchors, digests, starts, stops = [], [], [], []
    for rows, block, again in own:
        for i, (at, n) in enumerate(zip(block.begins.tolist(), block.counts.tolist())):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], again[at:at + n], [False]]).astype(np.int8)))
            if len(edges):
                anchors += [rows["anchor"][i].as_py()] * (len(edges) // 2)
                digests += [rows["digest"][i].as_py()] * (len(edges) // 2)
                starts += edges[::2].tolist()
                stops += edges[1::2].tolist()
    return pa.table({"anchor": pa.array(anchors, pa.int64()), "digest": pa.array(digests, pa.int64()),
                     "from": pa.array(starts, pa.int32()), "to": pa.array(stops, pa.int32())})


def repeated_strings(documents: DataFrame, length: int) -> DataFrame:
    """``(key, runs)``: for each text, by its MD5, the runs ``start, stop`` of
    positions where a string begins that also begins elsewhere. ``documents``
    has the texts as ``data``, copies included, and their ``key``."""
    spark = documents.sparkSession
    long_enough = documents.where(F.length("data") >= length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "anchor", "digest", "start", "count"]
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        for batch in batches:
            rows = [[] for _ in names]
            for key, data in zip(batch["key"], batch["data"]):
                text = data.as_py()
                for anchor, start, count in segments(text, length):
                    digest = xxhash.xxh3_64_intdigest(text[start:start + count + length - 1]) - (1 << 63)
                    for column, value in zip(rows, (key.as_py(), anchor, digest, start, count)):
                        column.append(value)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(rows, kinds)], names)

    every = long_enough.select("key", "data").mapInArrow(cut, "key binary, anchor long, digest long, start int, count int")
    every = cut_lineage(spark, every, "segments")
    twice = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    candidates = cut_lineage(spark, every.join(twice, "anchor"), "repeated-anchors")

    kinds = candidates.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "count")).alias("one"))
    kinds = cut_lineage(spark, kinds, "segment-kinds")
    whole = kinds.where("copies > 1").select("anchor", "digest", F.lit(0).alias("from"), F.col("one.count").alias("to"))
    # Segments alone with their anchor have nothing to be compared with.
    several = kinds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = kinds.join(several, "anchor").groupBy("one.key").agg(F.collect_list(F.struct(
        "anchor", "digest", F.col("one.start").alias("start"), F.col("one.count").alias("count"))).alias("pieces"))
    bodies = long_enough.select("key", "data").join(wanted, "key").select(F.explode(F.transform("pieces", lambda p: F.struct(
        p["anchor"].alias("anchor"), p["digest"].alias("digest"), p["count"].alias("count"),
        F.substring("data", p["start"] + 1, p["count"] + (length - 1)).alias("body")))).alias("p")).select("p.*").distinct()
    bodies = cut_lineage(spark, bodies, "segment-bodies")
    total = bodies.agg(F.sum(F.length("body"))).first()[0] or 0
    shards = max(1, total // SHARD_BYTES)
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    blocks = bodies.groupBy(shard).agg(F.greatest(F.lit(1), F.floor(F.sum(F.length("body")) / (2 * SHARD_BYTES))).cast("int").alias("blocks"))
    own = F.pmod(F.col("digest"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(
        F.least(b, own).alias("a"), F.greatest(b, own).alias("b")))
    dealt = bodies.withColumn("shard", shard).join(blocks, "shard").select(
        "shard", "anchor", "digest", "count", "body", own.alias("block"), F.explode(pairs).alias("pair")) \
        .select("*", (F.col("pair.a") == F.col("pair.b")).alias("own"))
    found = dealt.groupBy("shard", "pair").applyInArrow(
        lambda table: _repeated(table, length), "anchor long, digest long, from int, to int").union(whole)
    return candidates.join(found, ["anchor", "digest"]).groupBy("key").agg(F.collect_set(F.struct(
        (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("stop"))).alias("runs"))


def without_repeats(documents: DataFrame, length: int = 400, text_column: str = "text") -> DataFrame:
    """``documents`` with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` holds the text's UTF-8 bytes without those covered by a string of
    ``length`` bytes that also starts anywhere else, in the same or another row;
    overlaps count. Every copy goes, the first one too, and all is judged on the
    texts as given. ``n_spans`` counts the maximal removed runs. A null text is
    empty. Texts repeated in further rows are further copies. Columns of these
    names are replaced; ``length`` is more than 128.
    """
    if length <= ANCHOR + 8:
        raise ValueError(f"length must be over {ANCHOR + 8} bytes")
    data = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    runs = repeated_strings(documents.select(data.alias("data"), F.unhex(F.md5(data)).alias("key")), length)

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, row in zip(texts, found):
            text, end, parts, n = text.as_py(), 0, [], 0
            for run in sorted((r["start"], r["stop"] + length - 1) for r in row.as_py() or ()):
                if run[0] > end or not n:
                    parts.append(text[end:run[0]])
                    n += 1
                end = max(end, run[1])
            parts.append(text[end:])
            kept.append(b"".join(parts))
            removed.append(len(text) - len(kept[-1]))
            spans.append(n)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                           pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])

    rows = documents.drop("kept", "n_bytes", "n_removed", "n_spans")
    names = rows.columns
    return rows.select(F.struct(*names).alias("row"), data.alias("data"), F.unhex(F.md5(data)).alias("key")) \
        .join(runs, "key", "left").select("row", F.length("data").cast("long").alias("n_bytes"), cut("data", "runs").alias("cut")) \
        .select("row.*", "n_bytes", "cut.*")
