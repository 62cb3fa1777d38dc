"""Byte-level BPE encoding and decoding with a lazily built transducer.

A token sequence is what the merges give exactly when each two neighbours are
what the merges give for their own bytes. So one token alone can end at each
position of a piece, and the piece can be read byte by byte: a state holds the
tokens that are open, each with the token before it, and each step tells which
one ends. A token is certain, and emitted, once all open ones follow it. States
are made on first use and kept, so known text costs one lookup per byte.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.known_pieces import KnownPieces
from storeflow.llm.worker_cache import helper

#: Splits text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of Latin-1 characters only, whose letters, digits and blanks are few enough to name.
LATIN_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zªµºÀ-ÖØ-öø-ÿ]+| ?[0-9²³¹¼-¾]+"
                 r"| ?[^\t-\r \x85\xa0A-Za-zªµºÀ-ÖØ-öø-ÿ0-9²³¹¼-¾]+"
                 r"|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+")
LATIN = re.compile(r"[\x00-\xff]*").fullmatch
#: Bytes of text that are encoded at once, and ids that are decoded at once; a longer text is alone.
BLOCK = 1 << 20
#: Steps that the transducer may hold before it starts afresh, and twice the neighbours that it remembers.
KEPT = 1 << 19
#: Bytes of a long piece that are read before its first tokens are emitted.
LOOKAHEAD = 4096
#: An open token packs the id before it and its trie node; at a piece's start there is none before it.
NODE, START = (1 << 32) - 1, -1 << 32


def read_ranks(path: str | None = None) -> bytes:
    """A rank file (one base64 token and its rank per line), by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


class Codec:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.token_bytes = pa.array(map(self.tokens.get, range(max(self.tokens, default=-1) + 1)), pa.binary())
        self.split = regex.compile(pattern).findall
        self.split_latin = re.compile(LATIN_PATTERN).findall if pattern == SPLIT_PATTERN else self.split
        self.known = KnownPieces(lambda pieces: [self.encode_piece(piece.encode()) for piece in pieces])
        self.halves_of: dict[int, tuple[int, int] | None] = {}
        self.neighbours: dict[int, bool] = {}
        # A trie of the vocabulary: the next node by node and byte, and each node's depth and token.
        self.next: dict[int, int] = {}
        self.depth, self.token = [0], [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                key = node << 8 | byte
                if key not in self.next:
                    self.next[key] = len(self.depth)
                    self.depth.append(self.depth[node] + 1)
                    self.token.append(None)
                node = self.next[key]
            self.token[node] = rank
        self._reset()

    def _reset(self) -> None:
        self.states = [array("q", [START]).tobytes()]  # open tokens as bytes: a third of a tuple's memory
        self.numbers = {self.states[0]: 0}
        self.arcs: dict[int, tuple[int, int]] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``, itself twice for a
        single byte; None if merging its bytes doesn't lead to it."""
        if token not in self.halves_of:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                rank, best = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
                if rank == 1 << 60:
                    break
                parts[best:best + 2] = [parts[best] + parts[best + 1]]
            self.halves_of[token] = (token, token) if len(data) == 1 else \
                (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves_of[token]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both gives both again. Undoes the
        merges at their border, latest first: the border must never have been
        the next pair to join before the merge that closed it."""
        until = 1 << 60
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], 1 << 60) < until:
                return False
            first, second = self._halves(left), self._halves(right)
            if first[0] == left and second[0] == right:
                return True
            if second[0] == right or first[0] != left and left > right:
                until, left = left, first[1]
            else:  # of equal pairs the left one joins first
                until, right = right + 1, second[0]

    def _arc(self, number: int, byte: int) -> tuple[int, int]:
        """The state after ``byte`` and the token that ends there."""
        ahead, ending, following = [], None, self.next.get
        for open_ in array("q", self.states[number]):  # the token before in the high bits, the trie's node in the low ones
            node = following((open_ & NODE) << 8 | byte)
            if node is None:
                continue
            before = open_ & ~NODE
            ahead.append(before | node)
            token = self.token[node]
            if token is None or ending is not None:
                continue
            fits = self.neighbours.get(before | token)
            if fits is None:
                if len(self.neighbours) >= KEPT // 2:
                    self.neighbours.clear()
                fits = self.neighbours[before | token] = self._halves(token) is not None and (
                    before == START or self._fits(before >> 32, token))
            if fits:
                ending = token
        if ending is None:
            raise ValueError("the vocabulary lacks a byte or was not made by merges")
        ahead.append(ending << 32)
        state = array("q", ahead).tobytes()
        after = self.numbers.setdefault(state, len(self.states))
        if after == len(self.states):
            self.states.append(state)
        self.arcs[number << 8 | byte] = arc = (after, ending)
        return arc

    def _read_back(self, ends: list[int], at: int) -> list[int]:
        """The tokens before position ``at``, given the token that ends at each."""
        out = []
        while at:
            out.append(ends[at - 1])
            at -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token stays whole."""
        if data in self.ranks:
            return [self.ranks[data]]
        if len(self.arcs) >= KEPT:
            self._reset()
        number, out, ends = 0, [], []
        known, add = self.arcs.get, ends.append
        for byte in data[:LOOKAHEAD - 1]:  # most pieces end here
            number, ending = known(number << 8 | byte) or self._arc(number, byte)
            add(ending)
        for byte in data[LOOKAHEAD - 1:]:
            number, ending = known(number << 8 | byte) or self._arc(number, byte)
            add(ending)
            if len(ends) >= LOOKAHEAD:  # emit what all open tokens agree on
                starts = {len(ends) - self.depth[open_ & NODE] for open_ in array("q", self.states[number])}
                while len(starts) > 1:
                    last = max(starts)
                    starts = starts - {last} | {last - len(self.tokens[ends[last - 1]])}
                (certain,) = starts
                out += self._read_back(ends, certain)
                del ends[:certain]
        return out + self._read_back(ends, len(ends))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, none for null, and the bounds of each text's ids."""
        pieces, counts = [], []
        for text in texts.to_pylist():
            found = (self.split_latin if not text or text.isascii() or LATIN(text) else self.split)(text or "")
            pieces += found
            counts.append(len(found))
        return self.known.ids_of(pa.array(pieces, pa.string()), np.array(counts, np.int64))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of ids that lie end to end, with the bounds of each text's
        ids. Bytes that are not UTF-8 become U+FFFD."""
        data = self.token_bytes.take(pa.array(ids))  # the bytes of all tokens, one after the other
        if data.null_count:
            raise KeyError("an id without a token")
        starts = np.frombuffer(data.buffers()[1], np.int32, len(data) + 1)[bounds]
        texts = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(starts), data.buffers()[2]])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())

    def decode_stream(self, ids: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of successive groups of ids. A character whose bytes are
        spread over tokens or groups comes out once it is complete; bytes that
        are not UTF-8 become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for group in ids:
            yield machine.decode(b"".join(map(self.tokens.__getitem__, group)))
        yield machine.decode(b"", final=True)


def codec(ranks: bytes, pattern: str) -> Codec:
    """One codec per Python worker, kept over its tasks."""
    return helper((ranks, pattern), lambda: Codec(parse_ranks(ranks), pattern))


def blocks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs ``start, stop`` of rows whose ``sizes`` add up to ``BLOCK`` at most, or of one row."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BLOCK, "right")))
        yield start, stop
        start = stop


def encode(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as ``array<int>``; none for null or empty text."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own, bounds, n = codec(ranks, pattern), [np.zeros(1, np.int32)], 0
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        out = np.empty(sizes.sum(dtype=np.int64), np.int32)  # a token has a byte at least; what stays empty takes no memory
        for start, stop in blocks(sizes):
            found, ends = own.encode(texts.slice(start, stop - start))
            out[n:n + len(found)] = found.view(np.int32)
            bounds.append((n + ends[1:]).astype(np.int32))
            n += len(found)
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(pa.array(np.concatenate(bounds)), pa.array(out[:n]))

    return ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """Text of a column of token ids; empty for null or no ids."""
    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        own, out = codec(ranks, SPLIT_PATTERN), [pa.array([], pa.string())]
        sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
        for start, stop in blocks(sizes):
            out.append(own.decode(rows.slice(start, stop - start).flatten().to_numpy(),
                                  np.concatenate([[0], np.cumsum(sizes[start:stop], dtype=np.int64)])))
        return pa.concat_arrays(out)

    return text(ids)


def tokenized(documents: DataFrame, ranks: bytes | None = None, text_column: str = "text") -> DataFrame:
    """``documents`` with ``token_ids`` and ``decoded_text``, the text that the
    ids give back. Columns of those names are replaced; every row stays."""
    ranks = ranks or read_ranks()
    return documents.withColumn("token_ids", encode(F.col(text_column), ranks)) \
        .withColumn("decoded_text", decode(F.col("token_ids"), ranks))
