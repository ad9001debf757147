"""Tokenized corpora in compact binary blocks.

Texts are encoded with a byte-level BPE tokenizer and stored in document
order.  Each row of the output is a block of whole documents.  Within a block
the token ids are replaced by their frequency rank, so that common tokens take
one byte; the ranks are stored little-endian in one to four bytes each
(``data``), and their lengths in two bits each, apart from the data
(``control``).  Blocks are independent of each other: each carries its own
table from rank to token id.  Decoding looks the four lengths of a control
byte up in a table and gathers all bytes at once.

The blocks live in Parquet, so writing is atomic per task, works on any store
that Spark can reach and survives lost executors.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockpulse.llm.batches import in_pieces
from stockpulse.session import run_folder
from stockpulse.sources.tables import read_table

#: Tokens after which a block is closed; a longer document has a block of its own.
BLOCK_TOKENS = 1 << 20

#: Distinct words whose ids a worker remembers, and as many that it saw before those.
KNOWN_WORDS = 350_000

BLOCK_SCHEMA = (
    "shard int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "ids_by_rank binary, control binary, data binary"
)
DOCUMENT_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids_crc32 bigint"

# A single space between two words starts a new pre-token in the GPT-2 split pattern, so texts can be cut there.
_BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")

# White space besides spaces and line breaks, up to U+3000, and what keeps a space in a text without it from being a cut.
_RARE_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_NO_CUTS = ("  ", " \n", "\n ")

#: What follows the letters of a word is remembered up to this length.
TAIL_CHARS = 8

_token_id = attrgetter("id")

_LETTERS = regex.compile(r"\p{L}*")

# The GPT-2 split pattern, and the setting under which a tokenizer applies it to texts as they are.
_PRE_TOKENS = regex.compile(
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_SPLITS_AS_IS = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable Latin-1 as itself, the others as the letters from U+0100."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in kept]
    return {byte: chr(byte) for byte in kept} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def cut_at_spaces(text: str) -> list[str]:
    """A text cut at single spaces, so that its parts have the pre-tokens of the whole if each but the first follows a space."""
    if any(map(text.__contains__, _RARE_SPACES)) or any(map(text.__contains__, _NO_CUTS)):
        return _BETWEEN_WORDS.split(text)
    return text.split(" ")


class WordIds(dict):
    """Little-endian 32-bit token ids of each word after a space, encoded at first sight.

    New words go to the tokenizer's model pre-token by pre-token, which spares
    the bookkeeping of a full call.  Texts with a control token, and all texts
    if the tokenizer changes or splits them in another way, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        settings = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.control = [token["content"] for token in settings["added_tokens"]]
        split = settings["pre_tokenizer"] or {}
        self.in_words = settings["normalizer"] is None and _SPLITS_AS_IS.items() <= split.items()
        self.letters = byte_letters()
        self.before: dict[str, bytes] = {}
        self.tail_ids = lru_cache(4096)(self.ids)

    def model_ids(self, piece: str) -> bytes:
        """The ids of a pre-token in the letters of the vocabulary."""
        ids = list(map(_token_id, self.model.tokenize(piece)))
        return struct.pack(f"<{len(ids)}I", *ids)

    def piece_ids(self, piece: str) -> bytes:
        """The ids of one pre-token."""
        if piece.isascii() and piece.isprintable():
            piece = piece.replace(" ", self.letters[32])
        else:
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return self.model_ids(piece)

    def ids(self, text: str) -> bytes:
        """The ids of a text without control tokens."""
        return b"".join(map(self.piece_ids, _PRE_TOKENS.findall(text)))

    def mixed_ids(self, word: str) -> bytes:
        """The ids of a word after a space, whatever its characters."""
        end = _LETTERS.match(word).end()
        if end == len(word):
            return self.piece_ids(" " + word)
        if not end:
            return self.ids(" " + word)
        tail = word[end:]  # what follows a letter and is none starts a new pre-token
        return self[word[:end]] + (self.tail_ids(tail) if len(tail) <= TAIL_CHARS else self.ids(tail))

    def __missing__(self, word: str) -> bytes:
        found = self.before.get(word)
        if found is None:
            found = self.model_ids(self.letters[32] + word) if word.isascii() and word.isalpha() else self.mixed_ids(word)
        if len(word) <= 64:
            if len(self) >= KNOWN_WORDS:
                self.before = dict(self)
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as the tokenizer gives them for the text in one piece."""
        if not self.in_words or any(token in text for token in self.control):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        head, *words = cut_at_spaces(text)
        return self.ids(head) + b"".join(map(self.__getitem__, words))


def by_frequency(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, the most frequent first, and the rank of each id given."""
    if ids.max(initial=0) < len(ids) + (1 << 16):
        counts = np.bincount(ids)
        values = np.flatnonzero(counts)
        order = np.argsort(-counts[values], kind="stable")
        rank = np.zeros(len(counts), "<u4")
        rank[values[order]] = np.arange(len(order), dtype="<u4")
        return values[order], rank[ids]
    values, inverse, counts = np.unique(ids, return_inverse=True, return_counts=True)  # few ids from a wide range
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), "<u4")
    rank[order] = np.arange(len(order), dtype="<u4")
    return values[order], rank[inverse]


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Token ids as (ids by rank, control bytes, data bytes)."""
    values, ranks = by_frequency(ids)
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    codes = np.concatenate([extra, np.zeros(-len(extra) % 4, np.uint8)]).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return values.astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


# For each control byte: the bytes its four values take, and for each of the 16 output bytes its place in them or -1.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_TAKE = np.where(np.arange(4) < _LENGTHS[:, :, None], _STARTS[:, :, None] + np.arange(4), -1).reshape(256, 16)


def unpack(ids_by_rank: bytes, control: bytes, data: bytes, n_tokens: int) -> np.ndarray:
    """The token ids that ``pack`` was given."""
    codes = np.frombuffer(control, np.uint8)
    # Padding codes claim one byte each; zeros after the data stand for those and for absent high bytes.
    source = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(4, np.uint8)])
    sizes = _LENGTHS.sum(axis=1)[codes]
    take = _TAKE[codes]
    places = np.where(take < 0, len(source) - 1, take + (np.cumsum(sizes) - sizes)[:, None])
    ranks = source[places].reshape(-1).view("<u4")[:n_tokens]
    return np.frombuffer(ids_by_rank, "<u4")[ranks]


def _block(shard: int, first: int, doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(parts), "<u4")
    table, control, data = pack(ids)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([shard], pa.int32()),
            pa.array([first], pa.int64()),
            pa.array([len(ids)], pa.int64()),
            pa.array([doc_ids], pa.list_(pa.int64())),
            pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64())),
            pa.array([table], pa.binary()),
            pa.array([control], pa.binary()),
            pa.array([data], pa.binary()),
        ],
        ["shard", "first_token", "n_tokens", "doc_ids", "lengths", "ids_by_rank", "control", "data"],
    )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Encode the column ``text`` and write its ids to ``folder`` in ascending ``doc_id`` order.

    Every document ends with ``end_id``.  A null or empty text is just that id.
    Documents without an id come first; documents with equal ids all stay, in
    the order of their texts' hashes.  Other columns are ignored.  An empty
    table gives an empty folder that reads back as no documents.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        # A worker holds on to the value of a broadcast, and with it to the words that earlier tasks have encoded.
        tokenizer = spark.sparkContext.broadcast({"json": file.read()})
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer.value.get("words") or tokenizer.value.setdefault("words", WordIds(tokenizer.value["json"]))
        shard, written, held, doc_ids, parts = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in in_pieces(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = words.encode(text or "") + end
                if parts and held + len(ids) // 4 > block_tokens:
                    yield _block(shard, written, doc_ids, parts)
                    written, held, doc_ids, parts = written + held, 0, [], []
                doc_ids.append(doc_id)
                parts.append(ids)
                held += len(ids) // 4
        if parts:
            yield _block(shard, written, doc_ids, parts)

    order = (F.col("doc_id"), F.xxhash64("text"))
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = narrow.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: where its ids start in the corpus, how many there are and their checksum.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "data"):
            for block in batch.to_pylist():
                ids = unpack(block["ids_by_rank"], block["control"], block["data"], block["n_tokens"])
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array([block["shard"]] * len(ends), pa.int32()),
                        pa.array(starts + block["first_token"], pa.int64()),
                        pa.array(block["lengths"], pa.int64()),
                        pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                    ],
                    ["doc_id", "shard", "offset", "n_tokens", "ids_crc32"],
                )

    # One row per written shard, so this table is no longer than the number of tasks that wrote.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    starts = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))
    return (
        blocks.mapInArrow(decode, DOCUMENT_SCHEMA)
        .join(F.broadcast(starts), "shard")
        .select("doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
    )


def tokenized_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in a new folder and return what reading them back gives."""
    spark = docs.sparkSession
    folder = run_folder(spark, "token-files")
    write_token_files(docs, folder, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, folder)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokenize ``documents`` into token files and report each document's place, length and checksum."""
    return tokenized_documents(read_table(spark, base_dir, "documents"))
