"""Small helpers for work on Arrow batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: A word is a run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts are handled in pieces of about this many bytes, so that a task's memory does not depend on the batch size.
PIECE_BYTES = 4 << 20


def in_pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the ``column`` of each piece holds about ``limit`` bytes, or one row."""
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        per_row = max(1, batch.column(column).nbytes // rows)
        if per_row * rows <= limit:
            yield batch
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        yield batch.slice(start)
