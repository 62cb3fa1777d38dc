"""Language identification by piece unigrams summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, which the
forward algorithm gives in one pass; a text's is the product over its words.
Training is expectation maximisation: the expected use of each piece, over all
segmentations of the sampled words, becomes its new probability.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.bpe import LATIN, parse_ranks, read_ranks
from storeflow.llm.worker_cache import helper

#: Longest piece of letters in bytes that a vocabulary may have.
LONGEST = 48
#: Words whose scores a Python worker keeps before it starts afresh.
KEPT = 1 << 17
#: Words up to this many bytes, whose probabilities are no smaller than a double can be, are scored together.
SHORT = 30
#: Texts whose new words are scored together.
TOGETHER = 64
#: Words scored at once, which bounds the memory that a very long text takes.
AT_ONCE = 1 << 12
#: Letters that training takes at once of a longer word.
PART = 64
UNKNOWN = "und"
WORDS = regex.compile(r"\p{L}+").findall
#: The same for texts of Latin-1 characters only.
LATIN_WORDS = re.compile(r"[A-Za-zªµºÀ-ÖØ-öø-ÿ]+").findall


def words_of(text: str | None) -> Counter:
    """Letter runs in lower case, as UTF-8 after a blank, with their counts."""
    return Counter((LATIN_WORDS if LATIN(text) else WORDS)(text.lower())) if text else Counter()


def forward(word: bytes, pieces: dict[bytes, tuple[float, ...]], n: int) -> list[float]:
    """Log probability of ``word`` under each of ``n`` languages, over all segmentations."""
    reach, scale = [[1.0] * n], 0.0
    for end in range(1, len(word) + 1):
        total = [0.0] * n
        for size in range(1, min(LONGEST, end) + 1):
            chance = pieces.get(word[end - size:end])
            if chance:
                total = [t + r * c for t, r, c in zip(total, reach[-size], chance)]
        reach.append(total)
        if max(total) < 1e-200:  # long words: scale what the next steps need
            scale -= 200 * math.log(10)
            reach = [[r * 1e200 for r in row] for row in reach[-LONGEST:]]
    return [math.log(t) + scale if t > 0 else -1e4 + scale for t in reach[-1]]


def prefixes(pieces: Iterable[bytes]) -> dict[bytes, int]:
    """Each piece with its number, and the beginnings of pieces that are none themselves with -1."""
    found = {piece[:n]: -1 for piece in pieces for n in range(1, len(piece))}
    return found | {piece: i for i, piece in enumerate(pieces)}


def forward_short(words: list[bytes], numbers: dict[bytes, int], chances: np.ndarray) -> np.ndarray:
    """What ``forward`` gives for many words of ``SHORT`` bytes at most, in step. ``numbers`` comes from ``prefixes``."""
    steps = [([], [], []) for _ in range(SHORT + 1)]
    number = numbers.get
    for row, word in enumerate(words):
        for start in range(len(word)):
            for end in range(start + 1, len(word) + 1):
                piece = number(word[start:end])
                if piece is None:  # no longer piece starts like this either
                    break
                if piece >= 0:
                    at, from_, use = steps[end]
                    at.append(row)
                    from_.append(start)
                    use.append(piece)
    reach = np.zeros((SHORT + 1, len(words), chances.shape[1]))
    reach[0] = 1
    for end, (at, from_, use) in enumerate(steps):
        if at:
            parts = reach[from_, at] * chances[use]
            firsts = np.flatnonzero(np.diff(at, prepend=-1))
            reach[end, np.array(at)[firsts]] = np.add.reduceat(parts, firsts, axis=0)
    total = reach[[len(w) for w in words], np.arange(len(words))]
    return np.where(total > 0, np.log(np.maximum(total, 1e-300)), -1e4)


def expected_pieces(word: bytes, chance: dict[bytes, float], uses: dict[bytes, float], times: float) -> None:
    """Add ``times`` the expected number of each piece in ``word`` to ``uses``."""
    n = len(word)
    spans = [(i, j, p) for i in range(n) for j in range(i + 1, min(n, i + LONGEST) + 1)
             if (p := chance.get(word[i:j]))]
    before, after = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    for i, j, p in spans:
        before[j] += before[i] * p
    for i, j, p in reversed(spans):
        after[i] += after[j] * p
    if before[n] > 0:
        for i, j, p in spans:
            uses[word[i:j]] += times * before[i] * p * after[j] / before[n]


class LanguageModel:
    """Piece probabilities per language: ``languages`` sorted, ``pieces`` with one probability for each."""

    def __init__(self, languages: list[str], pieces: dict[bytes, tuple[float, ...]]):
        self.languages, self.pieces = languages, pieces
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.numbers = prefixes(pieces)
        self.chances = np.array(list(pieces.values())).reshape(len(pieces), len(languages))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its share of the probability
        of all; ``und`` and 0 for a text without letters."""
        counts = [words_of(text) if self.languages else {} for text in texts]
        if len(self.known) >= KEPT:
            self.older, self.known = self.known, {}
        new = {w: b" " + w.encode() for own in counts for w in own if w not in self.known and w not in self.older}
        if short := {w: data for w, data in new.items() if len(data) <= SHORT}:
            words = list(short)
            for i in range(0, len(words), AT_ONCE):
                part = words[i:i + AT_ONCE]
                rows = forward_short([short[w] for w in part], self.numbers, self.chances)
                self.known.update(zip(part, map(np.ndarray.tobytes, rows)))
        return [self._best(own) if own else (UNKNOWN, 0.0) for own in counts]

    def _best(self, counts: Counter) -> tuple[str, float]:
        known = self.known.get
        rows = np.frombuffer(b"".join([known(word) or self._learn(word) for word in counts])).reshape(len(counts), -1)
        total = np.fromiter(counts.values(), float, len(counts)) @ rows
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())

    def _learn(self, word: str) -> bytes:
        """The score per language of an older or a long word. Words are kept in
        two tables; when the newer one is full it takes the place of the older."""
        row = self.older.get(word) or array("d", forward(b" " + word.encode(), self.pieces, len(self.languages))).tobytes()
        self.known[word] = row
        return row


def train_languages(labelled: DataFrame, ranks: bytes | None = None, sample_rows: int = 250, rounds: int = 3,
                    text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Learn from rows with text and a language.

    Per language about ``sample_rows`` rows are read, chosen by a hash of their
    text; words of more than 64 letters count as several. ``ranks`` is the
    vocabulary, by default ``byte_bpe_multi_50k.tiktoken`` in the folder
    that TOKENIZER_DIR names. Without usable rows the model knows no language.
    """
    ranks = ranks or read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    vocabulary = {piece for piece in parse_ranks(ranks) if len(piece) <= LONGEST}
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")) \
        .where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return LanguageModel([], {})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_rows / n))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) <= share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], int] = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                for word, n in words_of(text).items():
                    for i in range(0, len(word), PART):
                        found[lang, word[i:i + PART]] += n
        yield pa.record_batch([[k[0] for k in found], [k[1] for k in found], list(found.values())],
                              schema=pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]))

    words = sample.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")) \
        .repartition("word").persist()
    languages = sorted(sizes)
    chances = {lang: dict.fromkeys(vocabulary, 1 / len(vocabulary)) for lang in languages}
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], chances=chances) -> Iterator[pa.RecordBatch]:
            uses: dict[str, dict[bytes, float]] = defaultdict(lambda: defaultdict(float))
            for batch in batches:
                for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                    expected_pieces(b" " + word.encode(), chances[lang], uses[lang], n)
            flat = [(lang, piece, n) for lang, row in uses.items() for piece, n in row.items()]
            yield pa.record_batch([[x[0] for x in flat], [x[1] for x in flat], [x[2] for x in flat]], schema=pa.schema(
                [("lang", pa.string()), ("piece", pa.binary()), ("uses", pa.float64())]))

        # At most one row per language and vocabulary entry comes back.
        used = words.mapInArrow(expect, "lang string, piece binary, uses double").groupBy("lang", "piece").agg(F.sum("uses")).toPandas()
        for lang, part in used.groupby("lang"):
            counts = {bytes(p): n for p, n in zip(part.iloc[:, 1], part.iloc[:, 2]) if n > 1e-3}
            total = sum(counts.values()) + 0.01 * len(vocabulary)
            chances[lang] = {p: (counts.get(p, 0.0) + 0.01) / total for p in vocabulary}
    words.unpersist()
    kept = {p for p in vocabulary if len(p) == 1 or len({chances[lang][p] for lang in languages}) > 1} \
        if len(languages) > 1 else vocabulary
    return LanguageModel(languages, {p: tuple(chances[lang][p] for lang in languages) for p in kept})


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred, score>`` of a text column."""
    languages, pieces = model.languages, model.pieces

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        own = _worker_model(languages, pieces)
        found = [p for i in range(0, len(texts), TOGETHER) for p in own.predict(texts[i:i + TOGETHER].to_pylist())]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return predict(text)


def _worker_model(languages: list[str], pieces: dict) -> LanguageModel:
    """The model of this Python worker's task, with the words it has scored."""
    return helper(id(pieces), lambda: LanguageModel(languages, pieces))
