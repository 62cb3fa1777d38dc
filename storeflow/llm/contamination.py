"""Benchmark passages in documents, by a prefix-filtered set join.

A benchmark item is a set of windows of ten words. A document that holds a window
holds all its word triples, so it is enough to look for one of them: the one that
the corpus has least often. Where a document has such a triple, its place in the
window says where the window must start; if that fits the document, its words are
compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes of benchmark items that are sent to the executors at once; more items take more passes.
BLOCK_BYTES = 8 << 20
TRIPLE = 3
#: A-Z in lower case; ASCII characters that are no letter or digit become blanks.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
                   for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class Windows:
    """The windows of some items, over numbered words."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.words: dict[bytes, int] = {}
        self.owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words)) for w in words_of(text)]
            for at in range(max(1, len(ids) - size + 1) if ids else 0):
                self.owners[tuple(ids[at:at + size])].add(item)

    def number(self, words: list[bytes]) -> np.ndarray:
        """Word numbers; -1 for words that no item has."""
        return np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))

    def runs(self, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and codes of the runs of ``n`` words that items could have."""
        at = np.flatnonzero(ids >= 0)
        for ahead in range(1, n):
            at = at[at + ahead < len(ids)]
            at = at[ids[at + ahead] >= 0]
        code = np.zeros(len(at), np.int64)
        for ahead in range(n):
            code = code * len(self.words) + ids[at + ahead]
        return at, code

    def codes(self) -> dict[int, np.ndarray]:
        """All codes of runs of each length that windows are looked up by."""
        found = defaultdict(set)
        for window in self.owners:
            n = min(TRIPLE, len(window))
            found[n].update(self.runs(np.array(window), n)[1].tolist())
        return {n: np.array(sorted(codes)) for n, codes in found.items()}

    def index(self, seen: dict[tuple[int, int], int]) -> dict[int, tuple[np.ndarray, list]]:
        """Per run length, each window's rarest run with the window and the run's offset in it."""
        entries = defaultdict(lambda: defaultdict(list))
        for window in self.owners:
            n = min(TRIPLE, len(window))
            _, codes = self.runs(np.array(window), n)
            best = min(range(len(codes)), key=lambda i: (seen.get((n, int(codes[i])), 0), i))
            entries[n][int(codes[best])].append((np.array(window), best))
        return {n: (np.array(sorted(table)), [table[c] for c in sorted(table)]) for n, table in entries.items()}

    def hits(self, text: bytes | None, index: dict) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, merged spans of words inside windows, and the items whose windows occur."""
        ids = self.number(words_of(text))
        starts, items = set(), set()
        for n, (codes, windows) in index.items():
            at, code = self.runs(ids, n)
            place = np.searchsorted(codes, code)
            found = np.flatnonzero(codes[np.minimum(place, len(codes) - 1)] == code)
            for p, entry in zip(at[found].tolist(), place[found].tolist()):
                for window, offset in windows[entry]:
                    start = p - offset
                    if 0 <= start <= len(ids) - len(window) and np.array_equal(ids[start:start + len(window)], window):
                        starts.add((start, start + len(window)))
                        items |= self.owners[tuple(window.tolist())]
        spans: list[tuple[int, int]] = []
        for a, b in sorted(starts):
            if spans and a <= spans[-1][1]:
                a, b = spans[-1][0], max(b, spans.pop()[1])
            spans.append((a, b))
        return len(ids), spans, items


def _rarity(documents: DataFrame, windows: Windows) -> dict[tuple[int, int], int]:
    """How often the whole corpus has each run of words of the items. The
    result has no more entries than the items have words."""
    wanted = windows.codes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                ids = windows.number(words_of(text.as_py()))
                for n, codes in wanted.items():
                    code = windows.runs(ids, n)[1]
                    place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
                    seen.update(zip(repeat(n), code[codes[place] == code].tolist()))
        yield pa.record_batch([pa.array([k[0] for k in seen], pa.int32()), pa.array([k[1] for k in seen], pa.int64()),
                               pa.array(list(seen.values()), pa.int64())], ["n", "code", "times"])

    found = documents.select("text").mapInArrow(count, "n int, code long, times long")
    return {(r["n"], r["code"]): r["times"] for r in found.groupBy("n", "code").agg(F.sum("times").alias("times")).collect()}


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """``(<id_column>, n_words, n_hit, items, spans)`` for every row of ``documents``.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. A window is ``size`` consecutive words of an item; a shorter item is
    one window. ``n_hit`` counts the document's words inside any occurrence of a
    window, ``spans`` says where (first word, word after the last), ``items`` has
    the ids, as text, of the items whose windows occur. Null texts have no words;
    items without words or id are ignored; repeated items count once.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).cast("binary").alias("text")) \
        .where("item is not null and text is not null")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    size_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size_bytes // BLOCK_BYTES) or 1
    found = []
    for block in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == block).toPandas()  # BLOCK_BYTES on average
        windows = Windows([(i, bytes(t)) for i, t in zip(part["item"], part["text"])], size)
        found.append(_found(windows, windows.index(_rarity(texts, windows)))(F.col("text")))
    both = lambda name: F.array_distinct(reduce(F.concat, (F.col(f"found{i}.{name}") for i in range(passes))))
    inside = F.col("spans") if passes == 1 else F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["stop"] - 1))))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]) if passes == 1 else F.size(inside)
    return texts.select("id", *[f.alias(f"found{i}") for i, f in enumerate(found)]) \
        .select(F.col("id").alias(id_column), F.col("found0.n_words"), both("items").alias("items"), both("spans").alias("spans")) \
        .select(id_column, "n_words", n_hit.cast("long").alias("n_hit"), "items", "spans")


def _found(windows: Windows, index: dict):
    @F.arrow_udf("struct<n_words: long, spans: array<struct<start: long, stop: long>>, items: array<string>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = [windows.hits(t.as_py(), index) for t in texts]
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        return pa.StructArray.from_arrays([
            pa.array([n for n, _, _ in rows], pa.int64()),
            pa.array([[{"start": a, "stop": b} for a, b in spans] for _, spans, _ in rows], pa.list_(span)),
            pa.array([sorted(items) for _, _, items in rows], pa.list_(pa.string()))], ["n_words", "spans", "items"])

    return found
