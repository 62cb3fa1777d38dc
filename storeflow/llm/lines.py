"""Removal of lines that other lines nearly repeat.

Lines are compared by their words and numbers in lower case. Equal ones
collapse first. Two different lines are linked if their edit similarity is high
enough. Such lines share most of their letters in whole words, so lines meet by
min-hashes that choose each word in proportion to its length: all words of one of
``KEYS`` draws must agree. Only lines that share a draw with a line of similar
length bring their text for the edit distance, once for all draws that they share
with the same lines. Of each connected group the first occurrence stays.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.components import connected_components
from storeflow.llm.worker_cache import forget
from storeflow.sources.sinks import cut_lineage, stage_tables, written

#: Keys that one task compares on average.
TASK_ROWS = 400_000
#: The same for lines with their text, whose edit distances take longer.
TEXT_ROWS = 16_000
#: Parts in which lines with their text come together, one after the other, which takes the most disk of all steps.
PARTS = 2
#: Keys that a task gathers before it hands them out, and different lines that it remembers.
GATHERED = 1 << 20
#: Pairs of lines that are measured together.
TOGETHER = 256
#: Letters of a pair from which on it is measured alone.
LONG = 10_000
#: Lines whose counted words a task keeps.
LINES_SPLIT = 1 << 14
#: Crowded shares up to which their short table is broadcast.
FEW = 100_000
WORD = re.compile(r"[^\W_]+")
#: A letter of Thai, Lao, Burmese, Khmer, Japanese or Chinese.
LETTER = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
#: Odd multiplier of the word hashes.
BASE = 0x9E3779B97F4A7C15
#: Draws per line and words per draw. Lines that share two thirds of their letters agree in one of the draws in 97 of 100 cases.
KEYS, DRAWN = 10, 3
#: Words drawn from lines with a common key, and how many must agree before the edit distance is
#: measured. Lines that share two thirds of their letters have 80 on average.
COMPARED, LEAST_EQUAL = 120, 62
#: The same for the first words drawn, which tell most unrelated lines apart. Lines that share two
#: thirds of their letters have 20 on average, and fewer than 6 once in a hundred million cases.
FIRST_COMPARED, FIRST_EQUAL = 30, 6
#: Part of the longer line in common words below which the edit distance isn't measured either.
LEAST_SHARED = 0.65


#: What ``normal`` makes of each Latin-1 character before blanks are squeezed; line feeds stay.
LATIN = bytes(ord(c) if c.isalnum() or c == "\n" else ord(" ") for c in map(chr, range(256)))


def normal(line: str) -> str:
    """The words of a line, or what a line without words has between its blanks."""
    return " ".join(WORD.findall(line.lower())) or " ".join(line.split())


@cache
def characters() -> tuple[np.ndarray, np.ndarray]:
    """What ``normal`` makes of every character, and which are letters of scripts that don't part words (1) or blanks (2)."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    kept, kind = np.full(len(every), ord(" "), np.uint32), np.zeros(len(every), np.uint8)
    for run in re.finditer(rf"{WORD.pattern}|\n", every):
        kept[run.start():run.end()] = np.arange(*run.span())
    for number, pattern in ((1, LETTER), (2, r"\s")):
        for run in re.finditer(f"{pattern}+", every):
            kind[run.start():run.end()] = number
    return kept, kind


def spaced(text: str) -> str:
    """``text`` with the letters of scripts that don't part words as words of their own."""
    if text.isascii():
        return text
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = characters()[1][points]
    letter, solid = kind == 1, kind != 2
    if not letter.any():
        return text
    apart = np.flatnonzero((letter[:-1] & solid[1:]) | (solid[:-1] & letter[1:])) + 1
    return np.insert(points, apart, ord(" ")).tobytes().decode("utf-32-le")


def normal_lines(text: str) -> list[str]:
    """``normal`` of every line of a text, by one table lookup for all its characters."""
    try:
        plain = text.lower().encode("latin-1").translate(LATIN).decode("latin-1")
    except UnicodeEncodeError:
        points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
        plain = characters()[0][points].tobytes().decode("utf-32-le")
    return [" ".join(words.split()) or " ".join(line.split()) for words, line in zip(plain.split("\n"), text.split("\n"))]


def differing(a: str, b: str) -> tuple[str, str]:
    """Both without their common beginning and end, which add nothing to their edit distance."""
    for back in (False, True):
        same, most = 0, min(len(a), len(b))
        while same < most:
            half = (same + most + 1) // 2
            equal = a[len(a) - half:len(a) - same] == b[len(b) - half:len(b) - same] if back else a[same:half] == b[same:half]
            same, most = (half, most) if equal else (same, half - 1)
        a, b = (a[:len(a) - same], b[:len(b) - same]) if back else (a[same:], b[same:])
    return a, b


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance. Each step treats a whole column as the bits of a number."""
    a, b = differing(a, b)
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    whole, top, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    up, down = whole, 0  # rows where the distance rises or falls from the row above
    for letter in b:
        equal = places.get(letter, 0)
        level = (((equal & up) + up) ^ up) | equal | down
        rises, falls = down | (whole & ~(level | up)), up & level
        distance += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 | 1, falls << 1
        level = equal | down
        up, down = (falls | ~(level | rises)) & whole, rises & level & whole
    return distance


def similar(a: str, b: str, similarity: float) -> bool:
    """Whether the edit distance is at most ``1 - similarity`` of the longer line."""
    settled = plainly_similar(a, b, similarity)
    return edit_distance(a, b) <= most_edits(a, b, similarity) if settled is None else settled


def most_edits(a: str, b: str, similarity: float) -> float:
    return (1 - similarity) * max(len(a), len(b)) + 1e-9


def plainly_similar(a: str, b: str, similarity: float) -> bool | None:
    """``similar`` where lengths or words tell, else None.

    Most near copies differ in a few words. Replacing these, with the next words
    as they are, is one way to edit, so it settles the matter if it is short
    enough; only else is the distance measured.
    """
    most = most_edits(a, b, similarity)
    if abs(len(a) - len(b)) > most:
        return False
    a, b = differing(a, b)
    if max(len(a), len(b)) <= 2 * most:  # short enough to replace as a whole, or to measure soon
        return True if max(len(a), len(b)) <= most else None
    left, right, i, j, edits = a.split(" "), b.split(" "), 0, 0, 0
    while edits <= most and i < len(left) and j < len(right):
        if left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        skip = next(((x, y) for x, y in ((1, 1), (1, 0), (0, 1), (2, 2), (2, 1), (1, 2), (2, 0), (0, 2))
                     if left[i + x:i + x + 2] == right[j + y:j + y + 2]), (1, 1))
        edits += max(sum(map(len, left[i:i + skip[0]])) + skip[0], sum(map(len, right[j:j + skip[1]])) + skip[1])
        i, j = i + skip[0], j + skip[1]
    edits += sum(len(w) + 1 for w in left[i:]) + sum(len(w) + 1 for w in right[j:])
    return True if edits <= most else None


def all_similar(pairs: list[tuple[str, str]], similarity: float) -> list[bool]:
    """``similar`` of each pair, whose lines differ in length by no more than the edits allowed.

    Pairs that differ over about the same length are measured together. Step ``t`` fills the
    distances of all beginnings with ``t`` letters in both lines, and of these only such
    as differ in length by no more than the edits allowed.
    """
    out = [False] * len(pairs)
    edits = [int(most_edits(a, b, similarity)) for a, b in pairs]
    rests = [differing(a, b) for a, b in pairs]
    letters = [len(a) + len(b) for a, b in rests]
    parts: list[list[int]] = []
    for i in sorted(range(len(pairs)), key=letters.__getitem__):
        if not parts or len(parts[-1]) == TOGETHER or letters[i] > 1.3 * letters[parts[-1][0]] + 20:
            parts.append([])
        parts[-1].append(i)
    for some in parts:
        if len(some) < 8 or letters[some[-1]] > LONG:
            for i in some:
                out[i] = edit_distance(*rests[i]) <= edits[i]
            continue
        most = np.array([edits[i] for i in some])
        points = [[np.frombuffer(line.encode("utf-32-le"), np.uint32) for line in rests[i]] for i in some]
        sizes = np.array([[len(first), len(second)] for first, second in points])
        ends, last, wide, long = sizes.sum(axis=1), sizes[:, 1] - sizes[:, 0], int(most.max()) + 2, int(sizes.max())
        small = ends.max() < 1 << 14 and max(int(line.max(initial=0)) for pair in points for line in pair) < 1 << 16
        kind, far = (np.uint16, 1 << 14) if small else (np.uint32, 1 << 30)
        # Lines as columns, the first of each pair backwards, so that one step compares two slices.
        a, b = (np.zeros((long + 2 * wide, len(some)), kind) for _ in range(2))
        for column, (first, second) in enumerate(points):
            a[wide + long - len(first):wide + long, column] = first[::-1]
            b[wide:wide + len(second), column] = second
        # Beginnings whose second part is d letters longer have row (wide + d) // 2 of the even or odd table.
        tables = [np.full((wide + 1, len(some)), far, kind) for _ in range(2)]
        tables[wide % 2][wide // 2] = 0
        found, one, ending = np.where(ends == 0, 0, far), kind(1), set(ends.tolist())
        for t in range(1, int(ends.max()) + 1):
            odd = (wide + t) % 2
            now, before, low = tables[odd], tables[1 - odd], 1 - odd  # the outermost row stays far
            d = 2 * low + odd - wide
            # Where the last letters of the beginnings in the first row are; those of the next rows follow.
            x, y = wide + long - (t - d) // 2, wide + (t + d) // 2 - 1
            skip, stop = max(0, -x, -y), min(wide - low, len(a) - x, len(b) - y)
            if skip < stop:
                own, rows = now[low + skip:low + stop], stop - skip
                differ = a[x + skip:x + stop] ^ b[y + skip:y + stop]
                np.minimum(differ, one, out=differ)
                own += differ
                np.minimum(before[skip:skip + rows], before[skip + 1:skip + 1 + rows], out=differ)
                differ += one
                np.minimum(own, differ, out=own)
            if t in ending:
                done = ends == t
                found[done] = now[(last[done] + wide) // 2, done]
        for i, near in zip(some, (found <= most).tolist()):
            out[i] = near
    return out


def counted_words(line: str) -> tuple[Counter[str], int]:
    """How often a line has each word, and the letters of them all with a blank each."""
    line = spaced(line)
    return Counter(line.split(" ")), len(line) + 1


def shared_letters(a: tuple[Counter[str], int], b: tuple[Counter[str], int]) -> float:
    """The part of the longer line that lies in words of both lines, by their ``counted_words``."""
    (left, size), (right, other) = a, b
    return sum([min(left[word], right[word]) * (len(word) + 1) for word in left.keys() & right.keys()]) / max(size, other)


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse."""
    up, back = (np.cumprod(np.full(size, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))
    return up, back


def word_hashes(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words ``text[start:end]``: each byte times a power of
    an odd base by its place, summed for all words at once, then mixed."""
    up, back = (powers if len(text) <= 1 << 20 else powers.__wrapped__)(1 << len(text).bit_length())
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(text * up[:len(text)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * back[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers whose every bit depends on all bits of ``x``."""
    for shift in (32, 29):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(BASE)
    return x ^ (x >> np.uint64(32))


def drawn_words(lines: list[str], draws: int = KEYS * DRAWN) -> np.ndarray:
    """A row of ``draws`` numbers for each line, each standing for one of
    its words: the one with the smallest hash divided by its length. Each line
    has a word. Repeats don't count, nor does the order.
    """
    if len(lines) > 1 << 10:
        return np.concatenate([drawn_words(lines[i:i + (1 << 10)], draws) for i in range(0, len(lines), 1 << 10)])
    text = np.frombuffer(spaced("\n".join([*lines, ""])).encode(), np.uint8)
    end = np.flatnonzero((text == ord(" ")) | (text == ord("\n")))
    start = np.concatenate([[0], end[:-1] + 1])
    first = np.concatenate([[0], np.flatnonzero(text[end] == ord("\n"))[:-1] + 1])
    hashes, light = word_hashes(text, start, end), (1 / (end - start + 1)).astype(np.float32)
    mixes, weights, drawn = np.empty_like(hashes), np.empty_like(light), np.empty((len(lines), draws), np.float32)
    for i, factor in enumerate(mixed(np.arange(1, draws + 1, dtype=np.uint64)) | np.uint64(1)):
        np.multiply(hashes, factor, out=mixes)
        np.right_shift(mixes, np.uint64(40), out=mixes)
        np.copyto(weights, mixes.view(np.int64), casting="unsafe")
        np.multiply(weights, light, out=weights)
        drawn[:, i] = np.minimum.reduceat(weights, first)
    return drawn


def line_keys(drawn: np.ndarray) -> np.ndarray:
    """A row of ``KEYS`` numbers for each row of drawn words, each standing for ``DRAWN`` of them."""
    drawn = np.ascontiguousarray(drawn[:, :KEYS * DRAWN]).view(np.uint32).reshape(-1, KEYS, DRAWN)
    keys = np.tile(np.arange(KEYS, dtype=np.uint64), (len(drawn), 1))
    for i in range(DRAWN):
        keys = mixed(keys * np.uint64(BASE) + drawn[:, :, i])
    return keys.view(np.int64)


#: A line's key with its digest and length, as it travels to the others of that key.
ENTRY = np.dtype([("key", "<i8"), ("digest", "<i8"), ("size", "<i4")])


def _partnered(entries: np.ndarray, similarity: float) -> pa.Table:
    """The lines that share their key with lines of similar length, in runs without a gap in length.

    A run gets a number made from its lines only. Near copies share
    several keys; where these bring the same lines together, one run is left of them. The
    smallest digest of a run is its ``key``: by it, most runs of the same near copies meet again.
    """
    key = entries["key"]
    order = np.argsort(key)
    again = key[order[1:]] == key[order[:-1]]
    entries = entries[order[np.append(again, False) | np.append(False, again)]] if len(key) else entries
    entries = entries[np.lexsort((entries["digest"], entries["size"], entries["key"]))]
    if len(entries):
        entries = entries[np.append(True, entries[1:] != entries[:-1])]
    key, digest, size = (np.ascontiguousarray(entries[name]) for name in ENTRY.names)
    near = (key[1:] == key[:-1]) & (size[:-1] >= similarity * size[1:] - 1e-9)
    start = np.flatnonzero(np.append(True, ~near)[:len(key)])
    length = np.diff([*start, len(key)])
    if not len(key):
        return pa.table({"key": key, "run": key, "digest": digest, "size": size})
    run = np.repeat(mixed(np.add.reduceat(mixed(digest.view(np.uint64)), start)).view(np.int64), length)
    leader, kept = np.repeat(np.minimum.reduceat(digest, start), length), np.repeat(length > 1, length)
    return pa.table({"key": leader[kept], "run": run[kept], "digest": digest[kept], "size": size[kept]})


def _partners(lines: DataFrame, similarity: float) -> DataFrame:
    """``(key, digest, size, runs)``: lines that share a key with others of similar length, and their runs.

    Keys travel in blocks, a block for each share that a task has keys of. A share too large for one
    task is dealt again line by line.
    """
    spark, shards = lines.sparkSession, max(1, lines.count() * KEYS // TASK_ROWS)

    def blocks(gathered: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate(gathered)
        shard = (mixed(entries["key"].view(np.uint64)) % np.uint64(shards)).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        entries, shard = entries[order], shard[order]
        edges = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        offsets = np.append(edges, len(entries)).astype(np.int64) * ENTRY.itemsize
        data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges), [None, pa.py_buffer(offsets), pa.py_buffer(entries)])
        return pa.record_batch([pa.array(shard[edges]), data.cast(pa.binary())], ["shard", "data"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for batch in batches:
            if len(batch):
                texts = batch["line"].to_pylist()
                entries = np.empty((len(texts), KEYS), ENTRY)
                entries["key"] = line_keys(drawn_words(texts))
                entries["digest"] = batch["digest"].to_numpy()[:, None]
                entries["size"] = np.fromiter(map(len, texts), np.int32, len(texts))[:, None]
                gathered.append(entries.ravel())
                n += entries.size
            if n >= GATHERED:
                yield blocks(gathered)
                gathered, n = [], 0
        if n:
            yield blocks(gathered)

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What ``_partnered`` finds, or the blocks as they came once there are too many."""
        held, n = [], 0
        for batch in batches:
            held += batch["data"].to_pylist()
            n = n + sum(map(len, held[-len(batch):])) if len(batch) else n
            if n > 8 * TASK_ROWS * ENTRY.itemsize:
                yield from (unsettled(block) for block in held)
                held = []
        if n > 8 * TASK_ROWS * ENTRY.itemsize:
            yield from (unsettled(block) for block in held)
        elif n:
            found = _partnered(np.frombuffer(b"".join(held), ENTRY), similarity)
            yield from found.append_column("data", pa.nulls(len(found), pa.binary())).to_batches()

    def unsettled(block: bytes) -> pa.RecordBatch:
        none = [pa.nulls(1, kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.int32())]
        return pa.record_batch([*none, pa.array([block], pa.binary())], ["key", "run", "digest", "size", "data"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["data"].to_pylist():
                entries = np.frombuffer(block, ENTRY)
                yield pa.record_batch([pa.array(np.ascontiguousarray(entries[name])) for name in ENTRY.names], list(ENTRY.names))

    def together(table: pa.Table) -> pa.Table:
        entries = np.empty(len(table), ENTRY)
        for name in ENTRY.names:
            entries[name] = table[name].to_numpy()
        return _partnered(entries, similarity)

    found = cut_lineage(spark, lines.mapInArrow(keyed, "shard int, data binary").repartition(shards, "shard")
                        .mapInArrow(met, "key long, run long, digest long, size int, data binary"), "runs")
    runs, crowded = found.where("data is null").drop("data"), found.where("data is not null").select("data")
    if not crowded.isEmpty():
        entries = cut_lineage(spark, crowded.mapInArrow(single, "key long, digest long, size int").distinct(), "crowded-keys")
        runs = runs.union(_met(entries, TASK_ROWS).groupBy("shard", "pair").applyInArrow(together, "key long, run long, digest long, size int"))
    return cut_lineage(spark, runs.groupBy("key", "digest", "size").agg(F.collect_set("run").alias("runs")), "paired-lines")


def _met(rows: DataFrame, most: int, texts: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt by their key, with the text of their lines if given. Values
    of a share too large for one task are cut, and each two cuts meet in a task."""
    spark, shards = rows.sparkSession, max(1, rows.count() // most)
    met = rows.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
    crowded = cut_lineage(spark, met.groupBy("shard").agg(F.floor(F.count("*") / (4 * most)).cast("int").alias("cuts")).where("cuts > 1"), "crowded")
    number = crowded.count()
    cuts = F.coalesce("cuts", F.lit(1)) if number else F.lit(1)
    if number:
        met = met.join(F.broadcast(crowded) if number <= FEW else crowded, "shard", "left")
    if texts is not None:
        met = met.join(texts, "digest")
    own = F.pmod(F.col("digest"), cuts).cast("int")
    return met.withColumn("pair", F.explode(F.transform(
        F.sequence(F.lit(0), cuts - 1), lambda c: F.struct(F.least(c, own).alias("a"), F.greatest(c, own).alias("b"))))) \
        .drop("cuts").repartition(shards, "shard", "pair")


def agreeing(drawn: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words drawn rows ``a`` and rows ``b`` have in common, pair by pair."""
    return np.concatenate([np.zeros(0, int), *((drawn[a[i:i + 4096]] == drawn[b[i:i + 4096]]).sum(axis=1) for i in range(0, len(a), 4096))])


def _linked(table: pa.Table, similarity: float) -> pa.Table:
    """Links that connect the similar lines of each run of one task, all to the smallest digest among them.

    Lines that are connected already are not measured.
    """
    digest, one, same = np.unique(table["digest"].to_numpy(), return_index=True, return_inverse=True)
    lines, sizes = table["line"].take(pa.array(one)).to_pylist(), table["size"].to_numpy()[one]
    runs = table["runs"].combine_chunks()
    line = np.repeat(same, pc.list_value_length(runs).to_numpy(zero_copy_only=False))
    run = runs.flatten().to_numpy()
    order = np.lexsort((line, sizes[line], run))
    line, run = line[order], run[order]
    new = np.append(True, (line[1:] != line[:-1]) | (run[1:] != run[:-1]))[:len(line)]
    line, run = line[new], run[new]
    size, first = sizes[line], drawn_words(lines, FIRST_COMPARED) if lines else None
    drawn, row = np.empty((0, COMPARED), np.float32), np.full(len(digest), -1)  # all words drawn, of lines that need them
    root, members = np.arange(len(digest)), {}
    words = lru_cache(LINES_SPLIT)(lambda i: counted_words(lines[i]))
    measured: set[tuple[int, int]] = set()
    unsettled: list[tuple[int, int]] = []

    def link(pair: tuple[int, int]) -> None:
        a, b = sorted((int(root[i]) for i in pair), key=lambda i: len(members.get(i, "1")))
        if a != b:  # the smaller group joins the larger one
            moved = members.pop(a, [a])
            root[moved] = b
            members.setdefault(b, [b]).extend(moved)

    def settle() -> None:
        """Measures the pairs whose words did not tell, as far as they are still apart."""
        apart = [(i, j) for i, j in unsettled if root[i] != root[j]]
        unsettled.clear()
        for pair, near in zip(apart, all_similar([(lines[i], lines[j]) for i, j in apart], similarity)):
            if near:
                link(pair)

    at = np.arange(len(line))
    starts = np.flatnonzero(np.append(True, run[1:] != run[:-1])[:len(run)])
    for ahead in count(1):
        at = at[at + ahead < len(line)]
        at = at[(run[at + ahead] == run[at]) & (size[at] >= similarity * size[at + ahead] - 1e-9)]
        if not len(at):
            break
        if ahead & (ahead - 1) == 0:  # now and then leave out runs that are connected throughout
            roots = root[line]
            whole = np.minimum.reduceat(roots, starts) == np.maximum.reduceat(roots, starts)
            at = at[~np.repeat(whole, np.diff([*starts, len(run)]))[at]]
        a, b = line[at], line[at + ahead]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        maybe = agreeing(first, a, b) >= FIRST_EQUAL
        a, b = a[maybe], b[maybe]
        ends = np.unique(np.concatenate([a, b]))
        new = ends[row[ends] < 0]
        if len(new):
            row[new] = len(drawn) + np.arange(len(new))
            drawn = np.concatenate([drawn, drawn_words([lines[i] for i in new.tolist()], COMPARED)])
        alike = agreeing(drawn, row[a], row[b]) >= LEAST_EQUAL
        for pair in zip(a[alike].tolist(), b[alike].tolist()):
            if root[pair[0]] == root[pair[1]] or pair in measured:
                continue
            measured.add(pair)
            x, y = lines[pair[0]], lines[pair[1]]
            if shared_letters(*map(words, pair)) >= LEAST_SHARED and (near := plainly_similar(x, y, similarity)) is not False:
                link(pair) if near else unsettled.append(pair)
            if len(unsettled) >= 4 * TOGETHER:
                settle()
    settle()
    # Digests are in order, so the first of a group is its smallest.
    links = [(first, i) for first, *others in map(sorted, members.values()) for i in others]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": digest[a], "b": digest[b]})


def without_repeated_lines(documents: DataFrame, similarity: float = 0.8, min_chars: int = 9,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with the repeated lines cut from the text, and ``n_lines`` and ``n_removed``.

    Lines end at line feeds. Blank lines stay. Lines without words and lines of
    fewer than ``min_chars`` letters, digits and blanks go only if another is equal. Of each group of linked
    lines the one with the smallest id, and there the first, stays. Rows that
    repeat an id with the same text count as one document and are cut alike. A
    null text stays null and has no lines. Columns ``n_lines`` and ``n_removed``
    are replaced; all others and all rows stay.
    """
    spark = documents.sparkSession
    id_type = dict(documents.dtypes)[id_column]
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("version"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The digest of every line; a line to compare with others has its text where the task first meets it."""
        forget()
        known: set[int] = set()
        for batch in batches:
            for from_ in range(0, len(batch), 256):
                part = batch.slice(from_, 256)
                rows, places, digests, lines = [], [], [], []
                for i, text in enumerate(part["text"].to_pylist()):
                    for place, line in enumerate(normal_lines(text)):
                        if line:
                            digest = xxhash.xxh64_intdigest(line)
                            new = digest not in known and len(line) >= min_chars and line[0].isalnum()
                            if new:
                                known.add(digest)
                            rows.append(i)
                            places.append(place)
                            digests.append(digest)
                            lines.append(line if new else None)
                if len(known) > GATHERED:
                    known.clear()
                if rows:
                    taken = part.select(["id", "version"]).take(pa.array(rows))
                    yield pa.record_batch([*taken.columns, pa.array(places, pa.int32()), np.array(digests, np.uint64).view(np.int64),
                                           pa.array(lines, pa.string())], ["id", "version", "place", "digest", "line"])

    with stage_tables():
        seen = cut_lineage(spark, texts.where("text is not null").mapInArrow(
            read, f"id {id_type}, version long, place int, digest long, line string"), "lines")
        different = seen.where("line is not null").select("digest", "line")
        paired = _partners(different, similarity)
        wanted = cut_lineage(spark, different.join(paired.select("digest").distinct(), "digest", "left_semi")
                             .dropDuplicates(["digest"]), "partnered-lines")
        part = F.pmod(F.xxhash64("key", F.lit("part")), F.lit(PARTS))
        links = [cut_lineage(spark, _met(paired.where(part == i), TEXT_ROWS, wanted).groupBy("shard", "pair")
                             .applyInArrow(lambda table: _linked(table, similarity), "a long, b long"), "line-links") for i in range(PARTS)]
        groups = connected_components(reduce(DataFrame.union, links))

        placed = seen.join(groups.withColumnRenamed("node", "digest"), "digest", "left") \
            .select("id", "version", "place", F.coalesce("component", "digest").alias("group"))
        first = placed.groupBy("group").agg(F.min(F.struct("id", "version", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
        gone = placed.join(first, "group").where(F.struct("id", "version", "place") != F.col("first")) \
            .groupBy("id", "version").agg(F.collect_set("place").alias("gone"))
        # The result reads this small table only, so all others can go.
        gone = written(spark, cut_lineage(spark, gone, "cut-places"), "repeated-lines")
    # An occurrence of a repeated row is the same place, so a lone document keeps its lines.
    rows = documents.drop("n_lines", "n_removed")
    lines = F.split(F.col(f"row.{text_column}"), "\n")
    left = F.when(F.col("gone").isNull(), F.col(f"row.{text_column}")).otherwise(F.array_join(F.filter(
        lines, lambda line, i: ~F.array_contains("gone", i)), "\n"))
    joined = rows.select(F.struct(*rows.columns).alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version")) \
        .join(gone, ["id", "version"], "left")
    return joined.select(*[left.alias(c) if c == text_column else F.col(f"row.{c}") for c in rows.columns],
                         F.when(F.col(f"row.{text_column}").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
                         F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"))
