"""Mixing sources to target weights by systematic sampling.

Every source gets a target in words.  Each of its documents is expected to
appear ``target / source size`` times, and the running sum of these
expectations lays the source's documents along a line.  With one random offset
added, a document is emitted once for each whole number that its own stretch
of the line crosses.  Documents lie on the line in runs ordered by size, up
and down in turn, so long and short ones are taken evenly and the words taken
come near the target.

No task has to sort a whole source.  Documents are dealt into blocks by a hash
of their id; counts of these blocks, made before any document moves, tell
where each block starts on the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.sources.tables import read_table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)

#: Words of the mix as a share of all words, and how often the words of one source may be taken at most.
SHARE = 1.5
MOST_COPIES = 2

#: Documents per block, were all documents of one source.
BLOCK_ROWS = 1000


def word_count(text: Column) -> Column:
    """Runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_copies: float = MOST_COPIES
) -> DataFrame:
    """Add the ``target`` of each source to a table of ``source`` (one row each) and ``source_size``.

    Sources in code point order, null last, weigh ``weights``, repeating.  They
    split ``share`` of all sizes by weight.  A target stops at ``most_copies``
    times its source's size, and what it leaves is split among the others.

    Sources with the least room per unit of weight stop first.  In that order,
    ``level`` is the part per unit of weight if all earlier sources stop; the
    first source with room for its part, and all later ones, get that part.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_room.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    total = F.sum("source_size").over(Window.partitionBy())
    left = F.lit(float(share)) * total - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    enough = F.when(F.col("room") >= F.col("level") * F.col("weight"), F.col("level"))
    return (
        sizes.select("source", "source_size")
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("room", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("level", F.first(enough, ignorenulls=True).over(so_far))
        .select("source", "source_size", F.coalesce(F.col("level") * F.col("weight"), F.col("room")).alias("target"))
    )


def mix_copies(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_copies: float = MOST_COPIES,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
    keep: tuple[str, ...] = ("*",),
) -> DataFrame:
    """Say how often the mix holds each document of a table with ``doc_id``, ``text`` and ``source``.

    Returns the struct column ``doc`` with the columns ``keep`` of the input,
    and ``size``, ``source_size``, ``target`` and ``copies``.  ``copies`` differs from the
    expectation by less than one.  A null source is a source of its own, a null
    text has size 0, and documents of a source without words are not taken.
    The result depends only on the rows and ``seed``; rows with equal ids and
    sizes are told apart by their texts.
    """
    blocks = docs.count() // block_rows + 1
    # Null becomes a key of its own, so that one shuffle by plain keys serves the join and the window.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key")
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    targets = source_targets(sizes, weights, share, most_copies).select(key, "source_size", "target")
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        docs.groupBy(key, block)
        .count()
        .select("key", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
        .join(targets, "key")
    )
    up_or_down = F.when(F.col("block") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
    place = F.col("start") + F.row_number().over(Window.partitionBy("key", "block").orderBy(up_or_down, "id", "text_hash"))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (
        docs.select(
            F.struct(*keep).alias("doc"),
            F.col("doc_id").alias("id"),
            F.xxhash64("text").alias("text_hash"),
            key,
            block,
            word_count(F.col("text")).alias("size"),
        )
        .join(starts, ["key", "block"])
        .withColumn("place", place)
        .select(
            "doc",
            "size",
            "source_size",
            "target",
            (F.floor(offset + each * F.col("place")) - F.floor(offset + each * (F.col("place") - 1))).alias("copies"),
        )
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as ``mix_copies`` says, with the columns of ``docs``."""
    copies = mix_copies(docs, **options).where("copies > 0")
    return copies.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document of ``documents`` the mix takes, and the target of its source."""
    mix = mix_copies(read_table(spark, base_dir, "documents"), keep=("doc_id",))
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
