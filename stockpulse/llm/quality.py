"""Quality rules for documents and for the hosts they come from.

Each document is measured on its whole text.  Some rules reject a document by
itself.  All rules together say how often a host's documents fail, and a host
that mostly publishes junk is rejected as a whole.

Hosts with few documents have unreliable failure rates.  A beta distribution
fitted to the rates of all hosts serves as prior, so that the rate of a small
host is drawn towards the usual rate and that of a large one hardly moves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockpulse.llm.batches import in_pieces
from stockpulse.llm.storage import stored
from stockpulse.sources.tables import read_table

#: A document with fewer words fails.
LEAST_WORDS = 20

#: Words in a window that counts as repeated text, and the percentage of such words above which a document fails.
WINDOW_WORDS = 8
MOST_REPEATED_PERCENT = 30

#: Symbols per 100 characters, and duplicate lines per 100 words, above which a document counts against its host.
MOST_SYMBOLS_PERCENT = 20
MOST_DUPLICATE_LINES_PERCENT = 10

#: Shrunk failure rate above which a host's documents are all rejected.
MOST_HOST_FAILURES = 0.7

#: With more hosts than this, their verdicts are not sent to every executor but meet the documents in a shuffle,
#: in which each host's documents are spread over so many parts.
MOST_BROADCAST_HOSTS = 100_000
HOST_PARTS = 64

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SPACES, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    windows = len(words) - width + 1
    if windows < 2:
        return 0
    hashes = np.fromiter(map(hash, zip(*(islice(words, i, None) for i in range(width)), strict=False)), np.int64, windows)
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(np.diff(hashes[order]) == 0)
    if not len(same):
        return 0
    alike = np.unique(np.concatenate([order[same], order[same + 1]])).tolist()
    texts = [tuple(words[i : i + width]) for i in alike]
    count = Counter(texts)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.array([i for i, text in zip(alike, texts, strict=True) if count[text] > 1], np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; words are parted by ASCII white space."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(data.translate(None, _SPACES).decode()),
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measured(docs: DataFrame, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """The struct ``doc`` with the columns ``keep`` of each document, its ``host`` and its ``MEASURES``."""
    rows = docs.select(F.struct(*keep).alias("doc"), F.col("source").alias("host"), F.col("text").cast("string").alias("text"))
    fields = [f for f in rows.schema if f.name != "text"] + [StructField(m, LongType()) for m in MEASURES]

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            values = np.array([measure(text) for text in batch.column("text").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("host"), *(pa.array(column) for column in values.T)],
                ["doc", "host", *MEASURES],
            )

    return rows.mapInArrow(compute, StructType(fields))


def host_rates(failures: DataFrame) -> DataFrame:
    """``host``, ``rate`` and ``shrunk_rate`` from a table of ``host`` and the boolean ``failed``.

    The prior is a beta distribution with the mean of the hosts' rates, each
    host counting once.  Rates of small hosts differ by chance alone: that of
    a host with ``n`` documents varies by ``mean * (1 - mean) * (1 / n + (1 -
    1 / n) * likeness)``, where ``likeness`` says how much documents of one
    host are alike.  It is fitted over all hosts by least squares, to which
    hosts with one document add nothing, and sets how many documents the prior
    counts for, one at least.  If hosts differ no more than by chance, every
    host gets the mean.  Documents without a host are left out.
    """
    hosts = failures.where("host is not null").groupBy("host").agg(
        F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")
    )
    hosts = hosts.withColumn("rate", F.col("failures") / F.col("documents"))
    chance, weight = 1 / F.col("documents"), 1 - 1 / F.col("documents")
    sums = hosts.agg(
        F.avg("rate").alias("mean"),
        F.sum(weight).alias("weights"),
        F.sum(weight * F.col("rate")).alias("rates"),
        F.sum(weight * F.col("rate") * F.col("rate")).alias("squares"),
        F.sum(weight * chance).alias("by_chance"),
        F.sum(weight * weight).alias("squared_weights"),
    )
    mean = F.col("mean")
    spread = F.col("squares") - 2 * mean * F.col("rates") + mean * mean * F.col("weights")
    likeness = F.try_divide(F.try_divide(spread, mean * (1 - mean)) - F.col("by_chance"), F.col("squared_weights"))
    strength = F.when(likeness > 0, F.greatest(1 / likeness - 1, F.lit(1.0)))
    shrunk = (F.col("failures") + mean * F.col("strength")) / (F.col("documents") + F.col("strength"))
    prior = sums.select("mean", strength.alias("strength"))
    return hosts.join(F.broadcast(prior)).select(  # the prior is a single row
        "host", "rate", F.coalesce(shrunk, mean).alias("shrunk_rate")
    )


def judged(docs: DataFrame, keep: tuple[str, ...] = ("*",), most_host_failures: float = MOST_HOST_FAILURES) -> DataFrame:
    """Measure and judge documents with ``text`` and ``source`` (the host).

    Returns the struct ``doc`` with the columns ``keep``, the measures,
    ``base_failed`` (the document fails by itself), ``host_rate`` (the shrunk
    failure rate of its host) and ``kept``.  A null or empty text has no words
    and fails.  A document without a host is judged by itself alone.  Equal
    rows are judged alike, each counting for its host.
    """
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT
    )
    rows = stored(measured(docs, keep), "quality").withColumn("base_failed", base_failed)
    failed = (
        F.col("base_failed")
        | (F.col("n_symbols") * 100 > F.col("word_chars") * MOST_SYMBOLS_PERCENT)
        | (F.col("n_dup_lines") * 100 > F.col("n_words") * MOST_DUPLICATE_LINES_PERCENT)
    )
    hosts = host_rates(rows.select("host", failed.alias("failed"))).select("host", F.col("shrunk_rate").alias("host_rate"))
    bad = F.coalesce(F.col("host_rate") > most_host_failures, F.lit(False))
    return with_host_rates(rows, stored(hosts, "hosts")).withColumn("kept", ~F.col("base_failed") & ~bad)


def with_host_rates(rows: DataFrame, hosts: DataFrame, most_broadcast: int = MOST_BROADCAST_HOSTS) -> DataFrame:
    """Add each row's ``host_rate``, null without one; no host's rows have to meet in one task."""
    if hosts.count() <= most_broadcast:
        return rows.join(F.broadcast(hosts), "host", "left")
    parts = hosts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    spread = rows.withColumn("part", F.pmod(F.xxhash64(*MEASURES), F.lit(HOST_PARTS)).cast("int"))
    return spread.join(parts, ["host", "part"], "left").drop("part")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they are."""
    return judged(docs).where("kept").select("doc.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every document of ``documents``."""
    rows = judged(read_table(spark, base_dir, "documents"), keep=("doc_id",))
    return rows.select("doc.doc_id", *MEASURES, "base_failed", "kept", "host_rate")
