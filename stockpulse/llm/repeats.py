"""Removing passages that an earlier document has already.

Every byte is removed that lies in a string of ``LENGTH`` bytes which also
starts in a document with a smaller id.

Suffixes that share ``LENGTH`` bytes have to meet in one task.  Each string of
that length has a minimizer, the run of ``ANCHOR`` bytes in it with the lowest
hash, which depends on the string alone.  Neighbouring strings mostly have the
same one, so a text falls into stretches with a common minimizer, and
stretches are sent to the bucket of their minimizer.

Documents are dealt into shares of bounded size.  A share sends each distinct
stretch once, with the first of its documents that has it, so a bucket holds a
passage once per share, however many documents copy it.  The bucket answers
which parts of the stretch an earlier document has, and the share removes them
from all its copies.

A bucket sorts the suffixes of its stretches into a suffix array with the
lengths of their common prefixes.  One scan with a stack visits all intervals
of suffixes with a common prefix.  An interval whose suffixes are preceded by
different bytes is a maximal repeat; one preceded by the same byte throughout
is part of the longer repeat that starts a byte earlier.  Every maximal repeat
counts with all its occurrences, and all of them but those in its first
document are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.batches import in_pieces
from stockpulse.sources.tables import read_table

#: Bytes that a repeated string has at least, and bytes in a minimizer.
LENGTH = 50
ANCHOR = 14

#: Bytes of text per bucket and per share of the documents, on average, and of text cut into stretches at once.
BUCKET_BYTES = 8 << 20
SHARE_BYTES = 16 << 20
PIECE_BYTES = 2 << 20

#: Suffixes that are sorted at once; all stretches of a minimizer are sorted together.
SUFFIXES_AT_ONCE = 100_000

_WINDOW = LENGTH - ANCHOR + 1
_LONGEST = LENGTH + _WINDOW - 1
_POSITION_BITS = 31

#: Bytes of a padded stretch, whole 64-bit words.
_WIDTH = -(-_LONGEST // 8) * 8


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from each position."""
    power, covered, whole = data.astype(np.uint64) + np.uint64(1), 0, None
    size = 1
    while True:
        if ANCHOR & size:
            rest = power[covered:] if covered else power
            whole = rest.copy() if whole is None else whole[: len(rest)] * np.uint64(0xD6E8FEB86659FD93 + 2 * size) + rest
            covered += size
        if covered == ANCHOR:
            break
        power = power[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + power[size:]
        power ^= power >> np.uint64(29)
        size *= 2
    whole ^= whole >> np.uint64(32)
    whole *= np.uint64(0xFF51AFD7ED558CCD)
    return whole ^ whole >> np.uint64(33)


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts, joined in ``data`` and ending at ``ends``, into stretches with a common minimizer.

    Returns, for each stretch, its text, its first byte, the number of strings
    that start in it, the hash of its minimizer, where that lies in it, and a
    hash of all its bytes.
    """
    hashes = anchor_hashes(data)
    places = np.arange(len(hashes), dtype=np.uint64)
    lowest = hashes >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS) | places
    size = 1
    while size * 2 <= _WINDOW:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if size < _WINDOW:
        lowest = np.minimum(lowest[: len(lowest) - (_WINDOW - size)], lowest[_WINDOW - size :])
    anchor = (lowest & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[: len(anchor)]
    starts = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= ends[text])
    anchor, text = anchor[starts], text[starts]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text) != 0)])) if len(starts) else starts
    text, start, count, anchor = text[new], starts[new], np.diff(np.append(new, len(starts))), anchor[new]
    whole = count.astype(np.uint64)
    for string in (start, start + count - 1):  # the first and the last string cover the stretch
        for skip in (*range(0, LENGTH - ANCHOR, ANCHOR), LENGTH - ANCHOR):
            whole = (whole ^ whole >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + hashes[string + skip]
    return text, start, count, hashes[anchor], anchor - start, whole


def _padded(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all given ranges, each in a row of its own, followed by zeros."""
    rows = np.zeros((len(starts), _WIDTH), np.uint8)
    columns = np.arange(_WIDTH)
    for low in range(0, len(starts), 1 << 16):
        part = slice(low, low + (1 << 16))
        places = np.minimum(starts[part, None] + columns, max(len(data) - 1, 0))
        rows[part] = np.where(columns < sizes[part, None], data[places], 0)
    return rows


def common_intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """All intervals (first and last suffix, length) of a suffix array with a common prefix of ``LENGTH`` or more.

    ``shared[i]`` is the length of the common prefix of suffixes ``i`` and ``i + 1``.
    """
    stack: list[tuple[int, int]] = []
    for place, length in enumerate([*shared, 0]):
        first = place
        while stack and stack[-1][1] > length:
            first, common = stack.pop()
            yield first, place, common
        if length >= LENGTH and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def maximal_repeats(
    texts: np.ndarray, sizes: np.ndarray, starts: np.ndarray, docs: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Maximal repeats among distinct stretches.

    ``texts`` has one padded stretch per row; ``sizes`` are their lengths,
    ``starts`` the numbers of strings that start in them and ``docs`` the first
    documents that hold them.  Yields, for each repeat, its first document,
    the rows and offsets where it occurs, and its length.
    """
    row = np.repeat(np.arange(len(texts)), starts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
    left = sizes[row] - offset
    flat = texts.reshape(-1)
    suffixes = np.lib.stride_tricks.sliding_window_view(flat, _WIDTH)[row * texts.shape[1] + offset]
    order = np.lexsort([left, *suffixes.view(">u8").astype(np.uint64).T[::-1]])
    suffixes, row, offset, left = suffixes[order], row[order], offset[order], left[order]
    differ = suffixes[1:] != suffixes[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), _WIDTH)
    shared = np.minimum(shared, np.minimum(left[1:], left[:-1]))
    # The first byte of a stretch has an unknown one before it, which differs from all others.
    before = np.where(offset > 0, flat[row * texts.shape[1] + np.maximum(offset, 1) - 1].astype(np.int64), -1 - row)
    runs = np.flatnonzero(np.diff(np.concatenate([[False], shared >= LENGTH, [False]]).astype(np.int8)))
    for low, high in zip(runs[::2].tolist(), runs[1::2].tolist(), strict=True):
        for first, last, length in common_intervals(shared[low:high].tolist()):
            part = slice(low + first, low + last + 1)
            if (before[part] != before[low + first]).any():
                yield docs[row[part]].min(), row[part], offset[part], length


@dataclass
class Share:
    """The stretches of some texts, equal ones together."""

    data: np.ndarray
    doc_ids: np.ndarray  # of each text, ascending
    text: np.ndarray  # of each stretch, as are the next three
    start: np.ndarray
    count: np.ndarray
    inside: np.ndarray
    members: np.ndarray  # stretches, equal ones in a row with the first document's first
    edges: np.ndarray  # where each distinct stretch starts in ``members``; one more at the end
    ranked: np.ndarray  # distinct stretches by bucket, then by place
    buckets: np.ndarray  # where each bucket starts in ``ranked``; one more at the end

    @classmethod
    def of(cls, data: np.ndarray, ends: np.ndarray, doc_ids: np.ndarray, buckets: int) -> Share:
        fields, low = [(np.zeros(0, np.int64),) * 6], 0
        while low < len(ends):
            before = int(ends[low - 1]) if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right")))
            text, start, count, anchor, inside, whole = stretches(data[before : ends[high - 1]], ends[low:high] - before)
            bucket = (anchor >> np.uint64(32)).astype(np.int64) % buckets
            fields.append((text + low, start + before, count, inside, bucket, whole.view(np.int64)))
            low = high
        text, start, count, inside, bucket, whole = (np.concatenate(field) for field in zip(*fields, strict=True))
        members = np.argsort(whole, kind="stable")
        same = whole[members[1:]] == whole[members[:-1]]
        alike = np.flatnonzero(same)
        for low in range(0, len(alike), 1 << 16):  # equal hashes do not prove equal bytes
            part = alike[low : low + (1 << 16)]
            one, other = ((x, _padded(data, start[x], count[x] + LENGTH - 1)) for x in (members[part], members[part + 1]))
            same[part] = (count[one[0]] == count[other[0]]) & (one[1] == other[1]).all(axis=1)
        edges = np.append(np.flatnonzero(np.concatenate([[True], ~same])[: len(members)]), len(members))
        heads = members[edges[:-1]]
        ranked = np.lexsort([heads, bucket[heads]])
        starts = np.searchsorted(bucket[heads][ranked], np.arange(buckets + 1))
        return cls(data, doc_ids, text, start, count, inside, members, edges, ranked, starts)

    def packed(self) -> Iterator[tuple[int, bytes]]:
        """Each bucket with its distinct stretches and the first documents that hold them, compressed."""
        compress = zstandard.ZstdCompressor(level=6).compress
        for bucket in np.flatnonzero(np.diff(self.buckets)).tolist():
            part = self.members[self.edges[self.ranked[self.buckets[bucket] : self.buckets[bucket + 1]]]]
            held, times = np.unique(self.text[part], return_counts=True)
            sizes = self.count[part] + LENGTH - 1
            stop = np.cumsum(sizes)
            fields = (
                np.array([len(held), len(part)]),
                _planes(np.diff(self.doc_ids[held], prepend=0)),
                _planes(times),
                self.inside[part].astype(np.uint8),
                self.count[part].astype(np.uint8),
                self.data[np.repeat(self.start[part] - (stop - sizes), sizes) + np.arange(stop[-1])],
            )
            yield bucket, compress(b"".join(field.tobytes() for field in fields))

    def removed(self, answers: Iterable[tuple[int, bytes]]) -> np.ndarray:
        """Whether each byte goes, given each bucket's answers about the stretches sent to it."""
        doc = self.doc_ids[self.text[self.members]]
        later = np.flatnonzero(doc > np.repeat(doc[self.edges[:-1]], np.diff(self.edges)))
        begins, ends = [self.start[self.members[later]]], [(self.start + self.count + LENGTH - 1)[self.members[later]]]
        for bucket, content in answers:
            stretch, begin, end = np.frombuffer(zstandard.ZstdDecompressor().decompress(content), np.uint32).reshape(3, -1).astype(np.int64)
            distinct = self.ranked[self.buckets[bucket] + stretch]
            times = self.edges[distinct + 1] - self.edges[distinct]
            which = np.repeat(self.edges[distinct] - (np.cumsum(times) - times), times) + np.arange(times.sum())
            start = self.start[self.members[which]]
            begins.append(start + np.repeat(begin, times))
            ends.append(start + np.repeat(end, times))
        begin, end = np.concatenate(begins), np.concatenate(ends)
        order = np.argsort(begin, kind="stable")
        begin, reach = begin[order], np.maximum.accumulate(end[order])
        new = np.flatnonzero(np.concatenate([[True], begin[1:] > reach[:-1]])[: len(begin)])
        steps = np.zeros(len(self.data) + 1, np.int8)
        steps[begin[new]] = 1
        steps[reach[np.append(new[1:], len(begin)) - 1] if len(begin) else new] = -1
        return np.cumsum(steps[:-1], dtype=np.int8).view(bool)


def _planes(numbers: np.ndarray) -> np.ndarray:
    """The bytes of 64-bit numbers, all lowest bytes first; the high ones are mostly zero and compress well."""
    return np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T)


def unpack(content: bytes) -> tuple[np.ndarray, ...]:
    """First document, place of the minimizer, number of strings and bytes of each packed stretch."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(content), np.uint8)
    held, rows = raw[:16].view(np.int64).tolist()
    doc_ids, times = (np.ascontiguousarray(x.T).view("<i8").ravel() for x in raw[16 : 16 + 16 * held].reshape(2, 8, held))
    inside, count, data = np.split(raw[16 + 16 * held :], [rows, 2 * rows])
    return np.repeat(np.cumsum(doc_ids), times), inside, count, data


def minimizer_keys(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``ANCHOR`` bytes at each place."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    first, last = (words[places + skip].view("<u8").ravel() for skip in (0, ANCHOR - 8))  # together they cover all bytes
    keys = (first ^ first >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + last
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (keys >> np.uint64(32)).astype(np.uint32)


def removals(packed: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """What earlier documents have of the stretches that shares sent to a bucket.

    Yields places in ``packed``, numbers of stretches there, and the first and
    last byte (exclusive) of a part of the stretch that is to be removed.
    """
    kept, anchors = [], []
    for content in packed:
        _, inside, count, data = unpack(content)
        sizes = count.astype(np.int64) + LENGTH - 1
        anchors.append(minimizer_keys(data, np.cumsum(sizes) - sizes + inside))
    values, counts = np.unique(np.concatenate(anchors), return_counts=True)
    repeated = values[counts > 1]
    if not len(repeated):
        return
    for place, (content, anchor) in enumerate(zip(packed, anchors, strict=True)):  # most stretches are unique and go first
        doc, _, count, data = unpack(content)
        sizes = count.astype(np.int64) + LENGTH - 1
        keep = np.flatnonzero(repeated[np.minimum(np.searchsorted(repeated, anchor), len(repeated) - 1)] == anchor)
        first = np.cumsum(sizes) - sizes
        kept.append((doc[keep], np.full(len(keep), place), keep, anchor[keep], sizes[keep], _padded(data, first[keep], sizes[keep])))
    doc, share, stretch, anchor, sizes, texts = (np.concatenate(column) for column in zip(*kept, strict=True))
    order = np.lexsort([doc, sizes, *texts.view(">u8").astype(np.uint64).T[::-1], anchor])
    doc, share, stretch, anchor, sizes, texts = (x[order] for x in (doc, share, stretch, anchor, sizes, texts))
    new = np.concatenate([[True], (texts[1:] != texts[:-1]).any(axis=1) | (sizes[1:] != sizes[:-1]) | (anchor[1:] != anchor[:-1])])
    members = np.append(np.flatnonzero(new), len(doc))  # equal stretches, first document first
    head = members[:-1]
    texts = np.pad(texts[head], ((0, 0), (0, _WIDTH)))
    strings = sizes[head] - LENGTH + 1
    several = np.flatnonzero(np.diff(members) > 1)
    found = [(several, np.zeros(len(several), np.int64), sizes[head[several]], doc[head[several]])]
    groups = np.flatnonzero(np.diff(anchor[head].astype(np.int64), prepend=-1, append=-1))
    total = np.concatenate([[0], np.cumsum(strings)])
    place = 0
    while place < len(groups) - 1:
        upto = max(place + 1, int(np.searchsorted(total[groups], total[groups[place]] + SUFFIXES_AT_ONCE, "right")) - 1)
        rows = np.arange(groups[place], groups[upto])
        alone = np.repeat(np.diff(groups[place : upto + 1]) == 1, np.diff(groups[place : upto + 1]))
        rows = rows[~alone]
        for first_doc, row, offset, length in maximal_repeats(texts[rows], sizes[head[rows]], strings[rows], doc[head[rows]]):
            found.append((rows[row], offset, np.full(len(row), length), np.full(len(row), first_doc)))
        place = upto
    row, offset, length, first_doc = (np.concatenate(column) for column in zip(*found, strict=True))
    for low in range(0, len(row), 1 << 18):
        part = slice(low, low + (1 << 18))
        times = members[row[part] + 1] - members[row[part]]
        which = np.repeat(members[row[part]] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        later = doc[which] > np.repeat(first_doc[part], times)
        begin = np.repeat(offset[part], times)[later]
        which = which[later]
        yield widest(share[which], stretch[which], begin, begin + np.repeat(length[part], times)[later])


def widest(share: np.ndarray, stretch: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ranges that no other range of the same stretch contains."""
    order = np.lexsort([-end, start, stretch, share])
    share, stretch, start, end = share[order], stretch[order], start[order], end[order]
    group = np.cumsum((np.diff(share, prepend=share[:1]) != 0) | (np.diff(stretch, prepend=stretch[:1]) != 0))
    reach = np.maximum.accumulate((group << 32) + end)
    keep = np.concatenate([np.ones(min(1, len(end)), bool), reach[1:] > reach[:-1]])
    return share[keep], stretch[keep], start[keep], end[keep]


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document's text in UTF-8 without the passages that earlier documents have.

    Returns ``doc_id``, ``n_bytes`` of the whole text, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (binary, as a run may end inside a
    character).  A null text counts as empty.  Rows without an id lose nothing
    and serve no other row.  Rows with equal ids do not count as earlier than
    each other.
    """
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets, shares = total // BUCKET_BYTES + 1, total // SHARE_BYTES + 1
    # A share is cut twice, before and after the search, so its rows depend on their values alone.
    dealt = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("doc_id", "text"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        F.pmod(dealt, F.lit(shares)).cast("int").alias("share"), "doc_id", "text"
    )

    def squeeze(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=6).compress
        for batch in in_pieces(batches):
            texts = pa.array([compress(text.encode()) for text in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("share"), batch.column("doc_id"), texts], ["share", "doc_id", "text"])

    def opened(rows: pa.Table) -> tuple[pa.Array, list[bytes], Share]:
        """Ids and texts, those that can share a passage first and by id, and the stretches of these."""
        decompress = zstandard.ZstdDecompressor().decompress
        texts = [decompress(text) for text in rows.column("text").to_pylist()]
        ids = rows.column("doc_id").to_pylist()
        searched = [doc_id is not None and len(text) >= LENGTH for doc_id, text in zip(ids, texts, strict=True)]
        order = sorted(range(len(ids)), key=lambda row: (not searched[row], ids[row] or 0, texts[row]))
        ids, texts, upto = [ids[row] for row in order], [texts[row] for row in order], sum(searched)
        data = np.frombuffer(b"".join(texts[:upto]), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, texts[:upto]), np.int64, upto))
        return pa.array(ids, pa.int64()), texts, Share.of(data, ends, np.array(ids[:upto], np.int64), buckets)

    def ask(rows: pa.Table) -> pa.Table:
        share = rows.column("share")[0].as_py()
        packed = list(opened(rows)[2].packed())
        columns = [[share] * len(packed), [bucket for bucket, _ in packed], [content for _, content in packed]]
        return pa.table([pa.array(c, t) for c, t in zip(columns, sent, strict=True)], ["share", "bucket", "content"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: dict[int, list[tuple[int, bytes]]] = {}
        for batch in batches:
            for share, bucket, content in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                asked.setdefault(bucket, []).append((share, content))
        compress = zstandard.ZstdCompressor(level=6).compress
        for bucket, rows in asked.items():
            for place, *found in removals([content for _, content in rows]):
                edges = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
                numbers = np.stack(found).astype(np.uint32)
                answers = [compress(numbers[:, low:high].tobytes()) for low, high in zip(edges, edges[1:], strict=False)]
                columns = [[rows[p][0] for p in place[edges[:-1]]], [bucket] * len(answers), answers]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, sent, strict=True)], ["share", "bucket", "content"]
                )

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts, share = opened(rows)
        gone = share.removed(zip(answers.column("bucket").to_pylist(), answers.column("content").to_pylist(), strict=True))
        result, place = [], 0
        for text in texts:
            cut = gone[place : place + len(text)]  # empty for texts that were not searched
            place += len(text)
            if not cut.any():
                result.append((len(text), 0, 0, text))
                continue
            runs = int(cut[0]) + int((cut[1:] > cut[:-1]).sum())
            kept = np.frombuffer(text, np.uint8)[~cut].tobytes()
            result.append((len(text), len(text) - len(kept), runs, kept))
        columns = [pa.array(c, t) for c, t in zip(zip(*result, strict=True), (*[pa.int64()] * 3, pa.binary()), strict=True)]
        return pa.table([ids, *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    sent = (pa.int32(), pa.int32(), pa.binary())
    squeezed = marked.mapInArrow(squeeze, "share int, doc_id bigint, text binary")
    answers = (
        squeezed.groupBy("share")
        .applyInArrow(ask, "share int, bucket int, content binary")
        .repartitionById(buckets, "bucket")
        .mapInArrow(search, "share int, bucket int, content binary")
    )
    return (
        squeezed.groupBy("share")
        .cogroup(answers.groupBy("share"))
        .applyInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is removed from each of ``documents``, and a digest of what stays."""
    kept = without_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
