"""Fill-in-the-middle training texts: a document's middle moves behind its end.

A text is cut between units, each a word with the white space before it. The
units of a whole batch are counted without a loop: its UTF-8 bytes are viewed
as 64-bit words, arithmetic on a word marks each of its eight bytes that ends
a unit, and a running sum of the marks leads from a unit's number to its word
and, within that word, to its byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: One in each byte of a word, and the highest bit of each byte.
ONES = np.uint64(0x0101010101010101)
HIGH = ONES << np.uint64(7)
#: Bytes of text that are marked at once; a longer text is marked alone.
BLOCK = 1 << 24


def _blanks(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that is a space or one of the bytes 9 to 13."""
    low = words & ~HIGH
    from_tab, past_return = low + ONES * np.uint64(0x80 - 9), low + ONES * np.uint64(0x80 - 14)
    not_space = (low ^ ONES * np.uint64(32)) + ONES * np.uint64(0x7F)
    return (from_tab & ~past_return | ~not_space) & ~words & HIGH


def _lowest(marks: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The place (0 to 7) of the byte with the ``n``-th mark, counted from 1, in each word."""
    for i in range(1, 8):
        marks = np.where(n > i, marks & (marks - np.uint64(1)), marks)
    return np.bitwise_count((marks & -marks) - np.uint64(1)).astype(np.int64) >> 3


class Units:
    """The units of texts that lie end to end in ``data``, bounded by ``offsets``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words = np.zeros(len(data) // 8 + 1, np.uint64)
        words.view(np.uint8)[:len(data)] = data
        blanks = _blanks(words)
        after = blanks >> np.uint64(8)
        after[:-1] |= blanks[1:] << np.uint64(56)
        self.marks = ~blanks & after & HIGH
        last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
        np.bitwise_or.at(self.marks, last >> 3, np.uint64(0x80) << (8 * (last & 7)).astype(np.uint64))
        self.until = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)
        self.starts = offsets[:-1]
        self.before = self._before(self.starts)
        self.counts = self._before(offsets[1:]) - self.before

    def _before(self, at: np.ndarray) -> np.ndarray:
        """Units that end before each place."""
        word = at >> 3
        lower = (np.uint64(1) << (8 * (at & 7)).astype(np.uint64)) - np.uint64(1)
        return np.where(word > 0, self.until[word - 1], 0) + np.bitwise_count(self.marks[word] & lower)

    def end_of(self, n: np.ndarray) -> np.ndarray:
        """Bytes of each text's first ``n`` units."""
        wanted = self.before + n
        word = np.minimum(np.searchsorted(self.until, wanted), len(self.marks) - 1)
        nth = wanted - np.where(word > 0, self.until[word - 1], 0)
        return np.where(n > 0, 8 * word + _lowest(self.marks[word], nth) + 1 - self.starts, 0)


def _cuts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Units of each text and the byte places of its two cuts, each drawn by a number."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    out = [np.zeros(len(texts), np.int64) for _ in range(3)]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK, "right")) - 1)
        own = offsets[start:end + 1] - offsets[start]
        units = Units(data[offsets[start]:offsets[end]], own)
        drawn = [numbers[start:end] % (units.counts + 1) for numbers in (first, second)]
        for column, values in zip(out, (units.counts, units.end_of(np.minimum(*drawn)), units.end_of(np.maximum(*drawn)))):
            column[start:end] = values
        start = end
    return tuple(out)


def text_cuts(text: Column, first: Column, second: Column) -> Column:
    """A struct of ``n``, the units of the text, and ``start`` and ``stop``, the
    bytes before its middle and up to its end. Each cut follows as many units
    as its number (``first``, ``second``; long, not null) leaves when divided by
    ``n + 1``. Null counts as empty text."""
    @F.arrow_udf("n long, start long, stop long")
    def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(x) for x in _cuts(texts, first.to_numpy(), second.to_numpy())], ["n", "start", "stop"])

    return cuts(text, first, second)


def rearranged(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 42,
               percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``documents`` with the struct ``infilling`` (a column of that name is replaced):

    - ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
      middle) or ``plain`` for a text that stays as it is;
    - ``output``: the text to train on, with a marker before each part;
    - ``n``: units of the text; ``prefix``, ``middle``: these parts, null if plain.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of them as
    ``spm``. What happens to a text depends on ``seed`` and its id alone, so a
    rerun gives the same; rows that share an id share their draws, and a null id
    counts as empty. Null text counts as empty. Empty texts and those that hold
    a marker stay plain, so that every output can be taken apart again.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col(text_column), F.lit(""))
    plain = (text == "") | F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) \
        | F.contains(text, F.lit(MIDDLE)) | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    cut = documents.withColumn("infilling", F.struct(
        text_cuts(F.col(text_column), draws[0], draws[1]).alias("cuts"), form.alias("form")))
    data, start, stop = text.cast("binary"), F.col("infilling.cuts.start"), F.col("infilling.cuts.stop")
    prefix, middle, suffix = (F.substring(data, a, b).cast("string") for a, b in (
        (F.lit(1), start), (start + 1, stop - start), (stop + 1, F.octet_length(data))))
    output = F.when(F.col("infilling.form") == "plain", text) \
        .when(F.col("infilling.form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)) \
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    moved = F.col("infilling.form") != "plain"
    return cut.withColumn("infilling", F.struct(
        F.col("infilling.form").alias("form"), output.alias("output"), F.col("infilling.cuts.n").alias("n"),
        F.when(moved, prefix).alias("prefix"), F.when(moved, middle).alias("middle")))


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` made ``output`` of."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2])) \
        .otherwise(F.concat(part[2], part[3], part[1]))
