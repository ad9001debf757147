"""Group the spelling variants of words by reduced alphabets.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Letters are hashed to ``SYMBOLS`` symbols.  A word reduced
that way has a small neighbourhood of one edit, which is generated whole and
joined with the reduced vocabulary.  Near words always meet there, as their
reduced forms are equal or one edit apart; the words themselves then tell
which meetings are real.

Most generated neighbours belong to no word, so a Bloom filter of the reduced
vocabulary drops them before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.bloom import filled, found, mixed
from stockpulse.llm.storage import stored

#: A word is a run of Latin letters.
RUN = r"[A-Za-zÀ-ÿ]+"

#: Letters are hashed to so many symbols.
SYMBOLS = 8

#: Shorter or rarer words take no part.
LEAST_CHARS = 7
LEAST_COUNT = 2

#: A word is a variant of a near word that occurs so many times as often.
LEAST_RATIO = 10

#: Neighbours are generated for so many letters at once, also within a word.
PIECE_CHARS = 1 << 16

#: A reduced word is a number in this base, modulo 2**64; the base is odd, so it has an inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run``, one row for each word of each text, with only A to Z in lower case."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(RUN), F.lit(0))).alias("run"))


class Reduced:
    """Words of one batch as rows of symbols, with the numbers that their neighbours are made from."""

    def __init__(self, words: pa.Array):
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        self.sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.symbols = letters.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.word = np.repeat(np.arange(len(self.sizes)), self.sizes)
        place = np.arange(len(letters)) - self.starts[self.word]
        powers = np.full(int(self.sizes.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.power = np.cumprod(powers, dtype=np.uint64)[place]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.symbols * self.power, dtype=np.uint64)])
        self.before = sums[:-1] - sums[self.starts][self.word]
        self.whole = sums[self.starts + self.sizes] - sums[self.starts]
        self.first = place == 0

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word, number) of every different reduced word within one edit, each once, in portions.

        In a row of equal symbols only the first is deleted, and a symbol is
        inserted only where it does not follow an equal one: the other ways
        give the same words.
        """
        symbols = range(1, SYMBOLS + 1)
        yield np.arange(len(self.sizes)), self.whole
        end = _power(self.sizes)
        for c in symbols:  # inserted after the last letter
            last = self.starts + self.sizes - 1
            fits = self.symbols[last] != c
            yield np.flatnonzero(fits), (self.whole + np.uint64(c) * end)[fits]
        for start in range(0, len(self.symbols), PIECE_CHARS):
            part = slice(start, start + PIECE_CHARS)
            word, symbol, power, before = self.word[part], self.symbols[part], self.power[part], self.before[part]
            previous = np.where(self.first[part], np.uint64(0), np.roll(self.symbols, 1)[part])
            whole = self.whole[word]
            fits = previous != symbol
            yield word[fits], (before + (whole - before - symbol * power) * _INVERSE)[fits]
            for c in map(np.uint64, symbols):
                fits = symbol != c
                yield word[fits], (whole + (c - symbol) * power)[fits]
                fits = previous != c
                yield word[fits], (before + c * power + (whole - before) * np.uint64(_BASE))[fits]


def _power(exponents: np.ndarray) -> np.ndarray:
    powers = np.full(int(exponents.max(initial=0)) + 1, _BASE, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)[exponents]


def reduced_words(words: DataFrame) -> DataFrame:
    """Add to ``word`` and ``n`` the number ``reduced`` of the reduced word."""

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = mixed(Reduced(batch.column("word")).whole).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers)], ["word", "n", "reduced"])

    return words.select("word", "n").mapInArrow(reduce, "word string, n bigint, reduced bigint")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: every near word of every word of the table ``reduced_words`` made."""
    blocks = words.sparkSession.sparkContext.broadcast(filled(words.select("reduced")))

    def generate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word")
            for word, numbers in Reduced(texts).neighbours():
                keys = mixed(numbers)
                known = found(blocks.value, keys)
                yield pa.RecordBatch.from_arrays(
                    [texts.take(pa.array(word[known])), pa.array(keys[known].view(np.int64))], ["word", "reduced"]
                )

    neighbours = words.select("word").mapInArrow(generate, "word string, reduced bigint")
    others = words.select("reduced", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return neighbours.join(others, "reduced").where(F.levenshtein("word", "near", 1) == 1).drop("reduced")


def roots(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``: where a word ends up by following ``form`` through the table, which has no other words.

    ``most`` is the count of the most frequent word.  Each step leads to a
    word that is ``LEAST_RATIO`` times as frequent, which bounds the steps;
    every join doubles the steps taken.
    """
    ends = forms.select("word", F.col("form").alias("root"))
    steps = max(1, math.ceil(math.log(max(most, 2), LEAST_RATIO)))
    for _ in range(math.ceil(math.log2(steps))):
        ends = stored(ends, "roots")
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return ends


def spellings(words: DataFrame) -> DataFrame:
    """Group the words of a table with one row per occurrence in the column ``word``.

    Returns ``word``, ``n`` (occurrences), ``n_near`` (near words), ``form``
    and ``form_n`` (the most frequent near word, the smallest in code-point
    order on a tie, if it occurs ``LEAST_RATIO`` times as often; else null) and
    ``root`` (where following forms ends, the word itself without a form).
    Words under ``LEAST_CHARS`` characters or ``LEAST_COUNT`` occurrences are
    left out, and so are nulls.
    """
    counts = words.where(F.length("word") >= LEAST_CHARS).groupBy("word").agg(F.count("*").alias("n"))
    table = stored(reduced_words(counts.where(F.col("n") >= LEAST_COUNT)), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(table).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= LEAST_RATIO * F.col("n")
    grouped = stored(
        table.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    most = grouped.agg(F.max("n")).first()[0] or 0
    ends = roots(grouped.where("form IS NOT NULL"), most)
    return grouped.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))
