"""A blocked Bloom filter that Spark fills and tasks ask about many keys at once.

Keys are 64-bit hashes.  All bits of a key lie in one block of 64 bytes, so
asking costs one place in memory.  A key that was put in is always found; one
that was not is found rarely, and more often once the list outgrows
``MOST_BYTES``.  The filter therefore only spares work: whoever uses it checks
what it lets through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A block has so many words of 64 bits, and each key sets one bit in every word.
BLOCK_WORDS = 8

#: Bits per key, and the size in bytes at which the filter stops growing with the list.
KEY_BITS = 16
MOST_BYTES = 64 << 20

WORDS = [f"w{i}" for i in range(BLOCK_WORDS)]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all 64-bit numbers (the finisher of SplitMix64)."""
    keys = keys.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys ^= keys >> np.uint64(shift)
        keys *= np.uint64(factor)
    return keys ^ (keys >> np.uint64(31))


def block_of(bits: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each mixed key."""
    return (mixed(bits) % np.uint64(blocks)).astype(np.int64)


def bit_in(bits: np.ndarray, word: int) -> np.ndarray:
    """Which bit of word ``word`` of its block each mixed key sets: six bits of the key say so."""
    return (bits >> np.uint64(6 * word)) & np.uint64(63)


def found(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The places in ``keys`` of those that ``blocks``, one row of words per block, may hold."""
    bits = mixed(keys)
    places, block = np.arange(len(bits)), block_of(bits, len(blocks))
    for word in range(BLOCK_WORDS):  # most keys that were not put in drop out at the first words
        held = (blocks[block, word] >> bit_in(bits, word)) & np.uint64(1) == 1
        places, block, bits = places[held], block[held], bits[held]
    return places


def filled(keys: DataFrame) -> np.ndarray:
    """The blocks of a filter that holds the only column of ``keys``, of type bigint and without nulls.

    Every task sets the bits of its keys and Spark merges equal blocks, so
    the driver receives the finished filter only, at most ``MOST_BYTES``.
    """
    name = keys.columns[0]
    count = max(1, min(keys.count() * KEY_BITS, MOST_BYTES * 8) // (BLOCK_WORDS * 64))

    def set_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = mixed(batch.column(name).to_numpy(zero_copy_only=False))
            words = [(np.uint64(1) << bit_in(bits, word)).view(np.int64) for word in range(BLOCK_WORDS)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (block_of(bits, count), *words)], ["block", *WORDS])

    schema = ", ".join(f"{c} bigint" for c in ("block", *WORDS))
    merged = keys.mapInArrow(set_bits, schema).groupBy("block").agg(*(F.bit_or(w).alias(w) for w in WORDS)).toArrow()
    blocks = np.zeros((count, BLOCK_WORDS), np.uint64)
    rows = merged.column("block").to_numpy()
    for word, column in enumerate(WORDS):
        blocks[rows, word] = merged.column(column).to_numpy().view(np.uint64)
    return blocks


def possible(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """The rows whose ``key`` (bigint, never null) may be among the keys of ``listed``, none of those that are missing."""
    blocks = rows.sparkSession.sparkContext.broadcast(filled(listed))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(found(blocks.value, batch.column(key).to_numpy(zero_copy_only=False))))

    return rows.mapInArrow(ask, rows.schema)
