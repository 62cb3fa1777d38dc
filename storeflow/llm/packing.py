"""Sequences for training, packed without mixing documents.

A document's token ids are cut into pieces whose lengths are powers of two, the
longest first, so each piece fills a sequence of its own: nothing is padded and
no sequence holds two documents. Sequences of one length form a bucket, from
which a training step takes its batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeflow.llm.known_pieces import KnownPieces
from storeflow.llm.worker_cache import helper

#: A letter and the mark after it, between which a word always ends.
MARK = r"(\p{L})([!-/:-@\[-`{-~])"
#: Bytes of text that are encoded at once; a longer text is encoded alone.
BLOCK = 1 << 23
PIECES = "start long, length int, doc_tokens long, token_ids binary"


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class Words:
    """Encodes texts word by word. In such a vocabulary every token ends with a
    word, or between a letter and a mark that follows it, so a text's ids are
    those of its words in turn."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = True  # in a text, their names are ordinary text
        self.known = KnownPieces(lambda words: [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)])

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each text's followed by ``end``, and the bounds of each."""
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts.fill_null(""), MARK, r"\1 \2"))
        return self.known.ids_of(words.flatten(), pc.list_value_length(words).to_numpy(zero_copy_only=False), end)


def words_of(vocabulary: str) -> Words:
    """One encoder per Python worker, kept over its tasks."""
    return helper(vocabulary, lambda: Words(vocabulary))


def cut_points(tokens: int, longest: int) -> np.ndarray:
    """The ends of the pieces of a document: as many of the longest as fit, then falling powers of two."""
    full, rest = divmod(tokens, longest)
    powers = [1 << bit for bit in reversed(range(longest.bit_length() - 1)) if rest >> bit & 1]
    return np.cumsum([longest] * full + powers, dtype=np.int64)


def sequences(documents: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text",
              longest: int = 2048, end: int = 1) -> DataFrame:
    """One row per sequence: the document's id, ``start`` (its tokens before the
    piece), ``length``, ``doc_tokens``, ``token_ids`` (unsigned 32-bit numbers,
    the lowest byte first) and ``sequence_id``.

    Every document ends with the id ``end``, so an empty or null text gives one
    sequence of length 1. ``longest`` is a power of two. The ids of sequences of
    one length form a range of their own. Rows that share a document id, or have
    none, are packed separately; other columns aren't kept. An empty table gives no rows.
    """
    vocabulary = vocabulary or read_vocabulary()
    schema = f"_id {documents.schema[id_column].dataType.simpleString()}, {PIECES}"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = words_of(vocabulary)
        for batch in batches:
            row = 0
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            while row < len(batch):
                past = sizes[row - 1] if row else 0
                stop = max(row + 1, int(np.searchsorted(sizes, past + BLOCK, "right")))
                part = batch.slice(row, stop - row)
                ids, bounds = encoder.encode(part["text"], end)
                tokens = np.diff(bounds)
                cuts = [cut_points(n, longest) for n in tokens.tolist()]
                of = np.repeat(np.arange(len(part)), [len(c) for c in cuts])
                stops = np.concatenate(cuts)
                starts = np.where(np.diff(of, prepend=-1) > 0, 0, np.roll(stops, 1))
                places = np.concatenate([[0], bounds[of] + stops]) * 4
                data = pa.Array.from_buffers(pa.large_binary(), len(of), [None, pa.py_buffer(places), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part["_id"].take(pa.array(of)), pa.array(starts), pa.array((stops - starts).astype(np.int32)),
                     pa.array(tokens[of]), data.cast(pa.binary())],
                    ["_id", "start", "length", "doc_tokens", "token_ids"])
                row = stop

    found = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).mapInArrow(pieces, schema)
    # Ids of sequences are made of the bucket and a number that no other row has.
    bucket = F.shiftleft(F.round(F.log2("length")).cast("long"), 58)
    return found.withColumn("sequence_id", bucket.bitwiseOR(F.monotonically_increasing_id())).withColumnRenamed("_id", id_column)


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences to one folder per length."""
    packed.write.partitionBy("length").parquet(path)
