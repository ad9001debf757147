"""Finding benchmark items in documents, small changes included.

An item is found where some stretch of a document can be turned into it by few
edits.  By the q-gram lemma, an item of ``m`` characters and a stretch within
``k`` edits of it share at least ``m + 1 - q - k * q`` runs of ``q``
characters, at offsets that differ by ``k`` at most.  Shared runs are counted
by offset in bands that overlap, so that each such range of offsets lies whole
in one band.  Only bands that reach the count are aligned, within the band.
Of a long item, a part of ``PART_CHARS`` within its own edits is enough, so the
bands of long items have to reach the count of such a part only.
Items too short for such a run are found where they stand alone, unchanged.

Texts are compared in lower case with white space runs as one space.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.batches import in_pieces
from stockpulse.sources.tables import read_table

#: Length of the shared character runs; a power of two.
Q = 8

#: Edits allowed per character of an item.
EDIT_RATE = 0.1

#: Characters of a long item that prove a leak, and between the starts of the parts that are compared.
PART_CHARS = 200
PART_STEP = 50

#: Characters of benchmark items that are searched in one pass over the documents.
BLOCK_CHARS = 4_000_000

#: Characters of texts that are searched at once, shared runs counted at once, and stretches aligned side by side.
GROUP_CHARS = 1 << 18
PORTION = 1 << 20
SIDE_BY_SIDE = 256

_FILTER_BITS = 22

#: More edits than any item has, for places outside a band.
_FAR = 1 << 14

#: Where a word or a sign starts that does not continue a word.
_START = re.compile(r"(?<!\w)(?=\S)")
_WORD_CHAR = re.compile(r"\w")


def normalized(text: str | None) -> np.ndarray:
    """Code points of the text in lower case, with each run of white space as one space."""
    return np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le", "surrogatepass"), "<u4")


def _string(chars: np.ndarray) -> str:
    return chars.tobytes().decode("utf-32-le", "surrogatepass")


def gram_hashes(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters from each position."""
    hashes, length = chars.astype(np.uint64) + np.uint64(1), 1
    while length < Q and len(hashes) > length:
        hashes = hashes[:-length] * np.uint64(0x9E3779B97F4A7C15 + 2 * length) + hashes[length:]
        hashes ^= hashes >> np.uint64(31)
        length *= 2
    return hashes if length == Q else hashes[:0]


@dataclass
class ItemIndex:
    """The character runs of a block of benchmark items."""

    ids: list
    chars: list[np.ndarray]
    lengths: np.ndarray
    edits: np.ndarray
    part_edits: np.ndarray  # allowed in a part of the item, or in all of a short one
    least_runs: np.ndarray  # that a text shares with any such part
    hashes: np.ndarray  # distinct, ascending
    first: np.ndarray  # where each hash's occurrences start in item and offset; one more at the end
    item: np.ndarray
    offset: np.ndarray
    may_hold: np.ndarray  # by the top bits of a hash
    short: dict[str, list[int]]  # places of items with fewer than ``Q`` characters, by text

    @classmethod
    def of(cls, ids: list, texts: list[str | None], edit_rate: float = EDIT_RATE) -> ItemIndex:
        found = [(i, c) for i, c in zip(ids, map(normalized, texts), strict=True) if len(c)]
        chars = [c for _, c in found]
        short: dict[str, list[int]] = {}
        for place, c in enumerate(chars):
            if len(c) < Q:
                short.setdefault(_string(c), []).append(place)
        grams = [gram_hashes(c) for c in chars]
        sizes = np.array([len(g) for g in grams], np.int64)
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        hashes, first = np.unique(every[order], return_index=True)
        may_hold = np.zeros(1 << _FILTER_BITS, bool)
        may_hold[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        lengths = np.array([len(c) for c in chars], np.int64)
        edits, part_edits = (
            np.maximum(0, np.minimum((sizes * edit_rate).astype(np.int64), (sizes - Q) // Q))
            for sizes in (lengths, np.minimum(lengths, PART_CHARS))
        )
        return cls(
            [i for i, _ in found],
            chars,
            lengths,
            edits,
            part_edits,
            np.minimum(lengths, PART_CHARS) + 1 - Q - part_edits * Q,
            hashes,
            np.append(first, len(every)),
            np.repeat(np.arange(len(grams)), sizes)[order],
            (np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[order],
            may_hold,
            short,
        )


def shared_runs(index: ItemIndex, texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, place in it, item and offset in the item of every run that both hold, in portions of bounded size.

    Items are left out for texts that hold too few of their runs anywhere.
    """
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    grams = gram_hashes(np.concatenate(texts))
    place = np.flatnonzero(index.may_hold[grams >> np.uint64(64 - _FILTER_BITS)])
    slot = np.minimum(np.searchsorted(index.hashes, grams[place]), len(index.hashes) - 1)
    text = np.searchsorted(starts, place, "right") - 1
    same = (index.hashes[slot] == grams[place]) & (place + Q <= (starts + sizes)[text])  # not across two texts
    place, slot, text = place[same] - starts[text[same]], slot[same], text[same]

    def runs(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The occurrences in items of each slot, and how many each has."""
        times = index.first[slots + 1] - index.first[slots]
        return np.repeat(index.first[slots] - (np.cumsum(times) - times), times) + np.arange(times.sum()), times

    known = np.unique(text * len(index.hashes) + slot)
    which, times = runs(known % len(index.hashes))
    held = np.repeat(known // len(index.hashes), times) * len(index.ids) + index.item[which]
    enough = np.bincount(held, minlength=len(texts) * len(index.ids)).reshape(len(texts), -1) >= index.least_runs
    likely = enough.any(axis=1)[text]
    place, slot, text = place[likely], slot[likely], text[likely]
    if not len(slot):
        return
    ends = np.cumsum(index.first[slot + 1] - index.first[slot])
    cuts = np.searchsorted(ends, np.arange(0, ends[-1], PORTION), "right")
    for start, end in zip(cuts, [*cuts[1:], len(ends)], strict=True):
        which, times = runs(slot[start:end])
        of = np.repeat(text[start:end], times)
        kept = enough[of, index.item[which]]
        yield of[kept], np.repeat(place[start:end], times)[kept], index.item[which[kept]], index.offset[which[kept]]


def candidate_bands(index: ItemIndex, texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Texts, items and first offsets of the bands that share enough runs with the item, fullest first.

    A run of the item counts once for a band, however often the band holds it.
    The fourth array has the fewest edits of the whole item that the shared
    runs of each band leave possible.
    """
    longest = int(index.lengths.max())
    bands = max(map(len, texts)) + longest + 3  # more than there are, also before the text starts
    found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for text, place, item, offset in shared_runs(index, texts):
        # A band spans two widths and starts at every width, so each run counts for two bands.
        band = (place - offset) // (index.edits[item] + 1) + longest + 1
        first = ((text * len(index.ids) + item) * bands + band) * longest + offset
        runs = np.unique(np.concatenate([first, first - longest])) // longest
        starts = np.flatnonzero(np.diff(runs, prepend=-1))
        found.append(runs[starts])
        counts.append(np.diff(starts, append=len(runs)))
    keys, inverse = np.unique(np.concatenate(found), return_inverse=True)
    counts = np.bincount(inverse, np.concatenate(counts), len(keys)).astype(np.int64)
    both, band = keys // bands, keys % bands - longest - 1
    text, item = both // len(index.ids), both % len(index.ids)
    fewest = np.maximum(0, -((counts - index.lengths[item] - 1 + Q) // Q))
    enough = np.flatnonzero((fewest <= index.edits[item]) | (counts >= index.least_runs[item]))
    enough = enough[np.argsort(-counts[enough], kind="stable")]
    return text[enough], item[enough], band[enough] * (index.edits[item[enough]] + 1), fewest[enough]


def in_groups(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Texts of about ``GROUP_CHARS`` characters together, or a single longer one."""
    group, held = [], 0
    for text in texts:
        if group and held + len(text) > GROUP_CHARS:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


@dataclass
class Stretch:
    """An item or a part of it, to be aligned with a text along offsets ``start`` to ``start + width - 1``."""

    item: np.ndarray
    chars: np.ndarray
    start: int
    width: int
    budget: int


def banded_edits(stretches: list[Stretch]) -> np.ndarray:
    """Fewest edits between each item and a stretch of its text, or a number over the budget.

    All stretches of similar length are aligned side by side, a row of all
    their tables at a time, and leave once they cannot stay within budget.
    """
    found = np.zeros(len(stretches), np.int64)
    order = sorted(range(len(stretches)), key=lambda i: len(stretches[i].item))
    for start in range(0, len(order), SIDE_BY_SIDE):
        group = order[start : start + SIDE_BY_SIDE]
        found[group] = _edits_side_by_side([stretches[i] for i in group])
    return found


def _edits_side_by_side(group: list[Stretch]) -> np.ndarray:
    length, width = max(len(s.item) for s in group), max(s.width for s in group)
    items = np.zeros((length, len(group)), np.uint32)
    texts = np.full((len(group), length + width), 0xFFFFFFFF, np.uint32)
    for i, s in enumerate(group):
        items[: len(s.item), i] = s.item
        low, high = max(0, s.start), min(len(s.chars), s.start + len(s.item) + s.width)
        if low < high:
            texts[i, low - s.start : high - s.start] = s.chars[low:high]
    steps = np.arange(width, dtype=np.int16)
    lengths, budgets = np.array([len(s.item) for s in group]), np.array([s.budget for s in group])
    outside = steps >= np.array([s.width for s in group])[:, None]
    edits = np.where(outside, np.int16(_FAR), np.int16(0))
    found, here = budgets + 1, np.arange(len(group))  # the stretches that are still aligned
    for row in range(length):
        now = edits + (texts[:, row : row + width] != items[row, here, None])
        np.minimum(now[:, :-1], edits[:, 1:] + 1, out=now[:, :-1])
        now = np.minimum.accumulate(now - steps, axis=1) + steps
        now[outside] = _FAR
        edits = now
        ended = lengths[here] == row + 1
        if row % 16 == 15 or ended.any():
            best = edits.min(axis=1)
            found[here[ended]] = best[ended]
            stays = ~ended & (best <= budgets[here])
            if not stays.any():
                break
            if not stays.all():
                here, edits, texts, outside = here[stays], edits[stays], texts[stays], outside[stays]
    return found


def short_items_in(index: ItemIndex, text: str) -> Iterator[int]:
    """Places of the items under ``Q`` characters that the text holds, not as parts of longer words."""
    sizes = sorted({len(item) for item in index.short})
    for start in (match.start() for match in _START.finditer(text)):
        for size in sizes:
            places = index.short.get(text[start : start + size])
            if places and not _WORD_CHAR.match(text, start + size):
                yield from places


def items_in(index: ItemIndex, texts: list[str | None]) -> list[dict[int, int]]:
    """For each text, the fewest edits for each item (by place in the index) that it holds.

    If a text holds only parts of an item, the edits are those of one part.
    """
    found: list[dict[int, int]] = []
    for group in in_groups(map(normalized, texts)):
        held = [dict.fromkeys(short_items_in(index, _string(chars)), 0) if index.short else {} for chars in group]
        if len(index.hashes):
            bands = candidate_bands(index, group)
            _align_whole(index, group, bands, held)
            _align_parts(index, group, bands, held)
        found += held
    return found


def _portions(bands: tuple[np.ndarray, ...]) -> Iterator[Iterator[tuple[int, ...]]]:
    """The bands as rows, so many at a time that texts full of them need no more memory."""
    for start in range(0, len(bands[0]), 64 * SIDE_BY_SIDE):
        yield zip(*(column[start : start + 64 * SIDE_BY_SIDE].tolist() for column in bands), strict=True)


def _align_whole(index: ItemIndex, group: list[np.ndarray], bands: tuple[np.ndarray, ...], held: list[dict[int, int]]) -> None:
    """Add the items that the texts hold as a whole; bands that cannot lower an item's edits are skipped."""
    for rows in _portions(bands):
        places, stretches = [], []
        for text, item, start, fewest in rows:
            budget = int(index.edits[item])
            if fewest < held[text].get(item, budget + 1):
                places.append((text, item))
                stretches.append(Stretch(index.chars[item], group[text], start - budget, 4 * budget + 2, budget))
        for (text, item), stretch, edits in zip(places, stretches, banded_edits(stretches).tolist(), strict=True):
            if edits <= stretch.budget:
                held[text][item] = min(edits, held[text].get(item, edits))


def _align_parts(index: ItemIndex, group: list[np.ndarray], bands: tuple[np.ndarray, ...], held: list[dict[int, int]]) -> None:
    """Add the long items of which the texts hold a part only."""
    for rows in _portions(bands):
        places, stretches = [], []
        for text, item, start, _ in rows:
            last = int(index.lengths[item]) - PART_CHARS
            if last > 0 and item not in held[text]:
                edits, budget = int(index.edits[item]), int(index.part_edits[item])
                for skip in [*range(0, last, PART_STEP), last]:
                    part = index.chars[item][skip : skip + PART_CHARS]
                    places.append((text, item))
                    stretches.append(Stretch(part, group[text], start - edits + skip, 4 * edits + 2, budget))
        for (text, item), stretch, edits in zip(places, stretches, banded_edits(stretches).tolist(), strict=True):
            if edits <= stretch.budget:
                held[text].setdefault(item, edits)


def _blocks(benchmark: DataFrame, edit_rate: float) -> Iterator[ItemIndex]:
    """Indexes over all items, each over about ``BLOCK_CHARS`` characters, read one at a time."""
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        ids, texts = zip(*rows.collect(), strict=True) if not rows.isEmpty() else ((), ())
        yield ItemIndex.of(list(ids), list(texts), edit_rate)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for every benchmark item that a document holds.

    A null or empty text holds nothing.  Equal rows are reported each.  Items
    with the same text are all reported.  The benchmark is searched in blocks
    of bounded size, each in one pass over the documents.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(held) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = held.value
            for batch in in_pieces(batches):
                found = items_in(index, batch.column("text").to_pylist())
                rows = [
                    (doc_id, index.ids[item], edits)
                    for doc_id, items in zip(batch.column("doc_id").to_pylist(), found, strict=True)
                    for item, edits in items.items()
                ]
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits"])

        return run

    found = None
    for index in _blocks(benchmark, edit_rate):
        part = narrow.mapInArrow(search(spark.sparkContext.broadcast(index)), "doc_id bigint, item_id bigint, edits bigint")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they are; nothing is shuffled."""
    spark = docs.sparkSession

    def clean(held) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = held.value
            for batch in in_pieces(batches):
                yield batch.filter(pa.array([not items for items in items_in(index, batch.column("text").to_pylist())]))

        return run

    for index in _blocks(benchmark, edit_rate):
        docs = docs.mapInArrow(clean(spark.sparkContext.broadcast(index)), docs.schema)
    return docs


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item of ``benchmark`` found in ``documents``."""
    return benchmark_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
