"""Near duplicates by SimHash fingerprints.

Texts get a 64-bit fingerprint from their word shingles; texts whose
fingerprints differ in a few bits are near copies.  All links within the
radius are found, and their connected components are the groups of copies.

Fingerprints are cut into parts.  Two fingerprints within the radius agree in
all but ``radius`` parts at least, so each fingerprint goes to one bucket for
every choice of parts that may agree, and pairs need comparing inside buckets
only.  Inside, fingerprints are stored as vertical bit planes: one 64-bit word
holds one bit of 64 fingerprints.  Comparing a fingerprint with such a word
updates 64 distances at once in carry-save counters, and a word is abandoned
as soon as all 64 distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.batches import in_pieces
from stockpulse.llm.graphs import components_of_pairs, connected_components
from stockpulse.llm.storage import stored
from stockpulse.sources.tables import read_table

#: Words in a shingle, and bits in which the fingerprints of near copies may differ.
SHINGLE_WORDS = 3
MOST_BITS = 3

#: Parts that must agree in a bucket.  With more, buckets are smaller and there are more of them.
AGREEING_PARTS = 2

#: Comparisons of a fingerprint with 64 others that are held in memory at once.
COMPARE_AT_ONCE = 1 << 18

#: Words of 64 fingerprints that are laid out as bit planes at once; a larger bucket is laid out whole.
WORDS_AT_ONCE = 1 << 14

#: Fingerprints that a task reads before it compares those of all complete buckets.
ROWS_AT_ONCE = 1 << 20


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Unsigned XXH64 (seed 42) of every run of ``words`` words, repeats included; A-Z count as a-z.

    A text with fewer words is one shingle; one without words has none.
    """
    tokens = (text or "").encode().lower().split()  # bytes know ASCII letters and white space only
    if not tokens:
        return np.zeros(0, np.uint64)
    runs = zip(*(tokens[i:] for i in range(words)), strict=False) if len(tokens) >= words else [tokens]
    return np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of the hashes."""
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype(">u8")
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(bits * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (a signed long holding the 64 bits) of every row's whole text."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            prints = np.array([fingerprint(shingle_hashes(t, words)) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"],
            )

    narrow = docs.select(
        F.col("doc_id").cast("long"), text_hash(docs["text"]).alias("text_hash"), F.col("text").cast("string")
    )
    return narrow.mapInArrow(compute, "doc_id bigint, text_hash bigint, fingerprint bigint")


def text_hash(text: Column) -> Column:
    """A number that tells rows with equal ids apart by their texts."""
    return F.xxhash64(text.cast("string"))


def bucket_masks(radius: int, agreeing: int = AGREEING_PARTS) -> list[int]:
    """Masks of 64 bits such that any two fingerprints within ``radius`` agree under one of them."""
    edges = np.linspace(0, 64, radius + agreeing + 1).round().astype(int)
    parts = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, agreeing)]


def pairs_within(prints: np.ndarray, starts: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of the same bucket that differ in at most ``radius`` bits, in bounded portions.

    ``prints`` (unsigned 64-bit) lists the buckets one after another;
    ``starts`` holds the first row of each and the number of rows.
    """
    sizes = np.diff(starts)
    words = -(-sizes // 64)
    first_word = np.cumsum(words) - words
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(prints)) - starts[bucket]
    lanes = np.zeros((int(words.sum()), 64), np.uint64)
    filled = np.zeros_like(lanes, dtype=bool)
    place = first_word[bucket] + within // 64
    lanes[place, within % 64] = prints
    filled[place, within % 64] = True
    lane_bit = np.uint64(1) << np.arange(64, dtype=np.uint64)
    planes = np.stack([(((lanes >> np.uint64(b)) & np.uint64(1)) * lane_bit).sum(axis=1, dtype=np.uint64) for b in range(64)])
    empty = ~(filled * lane_bit).sum(axis=1, dtype=np.uint64)
    row_of_lane = (starts[np.repeat(np.arange(len(sizes)), words)] + (np.arange(len(lanes)) - np.repeat(first_word, words)) * 64)
    # A row meets the words from its own on; earlier words have met it already.
    meets = words[bucket] - within // 64
    done = np.cumsum(meets)
    counters = max(1, int(radius + 1).bit_length())
    start_row = 0
    while start_row < len(prints):
        base = done[start_row - 1] if start_row else 0
        end_row = max(start_row + 1, int(np.searchsorted(done, base + COMPARE_AT_ONCE, "right")))
        rows = np.repeat(np.arange(start_row, end_row), meets[start_row:end_row])
        ahead = np.arange(len(rows)) - np.repeat(done[start_row:end_row] - meets[start_row:end_row] - base, meets[start_row:end_row])
        word = place[rows] + ahead
        over = empty[word].copy()
        count = np.zeros((counters, len(rows)), np.uint64)
        for b in range(64):
            carry = planes[b][word] ^ (np.uint64(0) - (prints[rows] >> np.uint64(b) & np.uint64(1)))
            for digit in count:
                digit ^= carry
                carry &= ~digit
            over |= carry | _exceeds(count, radius)
            if b % 8 == 7:  # abandon the words in which all distances exceed the radius
                open_ = over != np.uint64(0xFFFFFFFFFFFFFFFF)
                rows, word, over, count = rows[open_], word[open_], over[open_], count[:, open_]
        near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
        found, lane = np.nonzero(near)
        a, b = rows[found], row_of_lane[word[found]] + lane
        yield a[a < b], b[a < b]
        start_row = end_row


def _exceeds(count: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose counter, stored by digits, is ``radius + 1``."""
    target, equal = radius + 1, ~np.zeros_like(count[0])
    for i, digit in enumerate(count):
        equal &= digit if target >> i & 1 else ~digit
    return equal


def whole_buckets(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.Table]:
    """Gather batches sorted by ``mask`` and ``key`` into tables of complete buckets, each of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    count, limit = 0, rows
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < limit:
            continue
        table = pa.Table.from_batches(held)
        mask, key = table.column("mask").to_numpy(), table.column("key").to_numpy()
        earlier = np.flatnonzero((mask != mask[-1]) | (key != key[-1]))
        last = int(earlier[-1]) + 1 if len(earlier) else 0  # where the last bucket starts, which may go on
        if last:
            yield table.slice(0, last)
        held, count = table.slice(last).to_batches(), len(mask) - last
        limit = max(rows, 2 * count)
    if count:
        yield pa.Table.from_batches(held)


def fingerprint_links(prints: DataFrame, radius: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits of each other.

    Within a bucket only as many links come out as are needed to connect it.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >= 1 << 63 else m) for m in bucket_masks(radius)])
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    buckets = distinct.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "mask", F.expr("fingerprint & bits").alias("key"), "fingerprint"
    )

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            yield from links_of(table)

    def links_of(table: pa.Table) -> Iterator[pa.RecordBatch]:
        mask, key, prints = (table.column(c).to_numpy() for c in ("mask", "key", "fingerprint"))
        new = np.flatnonzero(np.concatenate([[True], (mask[1:] != mask[:-1]) | (key[1:] != key[:-1]), [True]]))
        sizes = np.diff(new)
        prints = prints[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        portion = np.cumsum(-(-sizes // 64)) // WORDS_AT_ONCE
        cuts = np.flatnonzero(np.diff(portion, prepend=-1, append=-1))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        for first, last in zip(cuts, cuts[1:], strict=False):
            rows = prints[ends[first] : ends[last]]
            root = np.arange(len(rows))
            for a, b in pairs_within(rows.view(np.uint64), ends[first : last + 1] - ends[first], radius):
                root = components_of_pairs(root, a, b)
            linked = root != np.arange(len(rows))
            yield pa.RecordBatch.from_arrays([pa.array(rows[linked]), pa.array(rows[root[linked]])], ["a", "b"])

    return (
        buckets.repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
        .mapInArrow(link, "a bigint, b bigint")
        .distinct()
    )


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``first_hash`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the document itself included.  Documents without words, null texts
    included, have fingerprint zero and are linked like any other.  Rows with
    equal ids are linked only through their texts; ``first_hash`` says which
    text of a group goes with its smallest id.  An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    groups = connected_components(fingerprint_links(prints, radius))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")  # ids before rows without one
    first = prints.groupBy("fingerprint").agg(F.min(row).alias("first"))
    reached = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = reached.groupBy("component").agg(F.min("first").alias("first"))
    classes = reached.drop("first").join(smallest, "component").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("first_hash")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "first_hash")


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MOST_BITS) -> DataFrame:
    """Keep of each group of near copies the document with the smallest id; columns stay as they are.

    Documents without an id come last.  Of rows with equal ids, those go whose
    own text is a near copy; of rows with equal ids and texts one stays, and
    which one is open.
    """
    copies = near_copies(docs, words, radius)
    keys = copies.groupBy(F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash")).agg(
        F.count("*").alias("rows"),
        F.first(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_hash"))).alias("stays"),
    )
    keys = stored(keys.where("NOT stays OR rows > 1"), "copies")

    def same_row(key: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(key["copy_id"]) & (text_hash(docs["text"]) == key["copy_hash"])

    single = docs.join(keys, same_row(keys), "left_anti")
    repeated = keys.where("stays")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, same_row(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document of ``documents`` and the smallest id among its near copies."""
    copies = near_copies(read_table(spark, base_dir, "documents"))
    return copies.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
