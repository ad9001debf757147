"""Personal data in texts: fixed patterns, and identifiers learned from their contexts.

Four patterns with their checks find e-mail addresses, IP addresses, card
numbers and phone numbers.  They also serve as seeds: the words before them
("call me on") become lexical patterns.  A pattern is trusted for a kind if
nearly all identifiers seen after it are known to be of that kind, and an
identifier that no fixed pattern knows takes the kind of the trusted patterns
it follows.  Newly known identifiers support further patterns, so the two
score each other until nothing new is learned.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.storage import stored
from stockpulse.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Runs are taken whole and start where the last match ended or a run starts, so that long runs are read once.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: What may be an identifier: an address without a full domain, or a group of digits.
_MENTION = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+"
    r"|(?<![A-Za-z0-9])[(+]?[0-9](?:[\x20().-]{0,2}[0-9])++(?![A-Za-z0-9])"
)
_PATTERNS = (_EMAIL, _IP, _CARD, _PHONE, _MENTION)
_MENTIONS = len(KINDS)

#: Distinct identifiers of one kind that a pattern needs, and the share of all its identifiers that they must be.
LEAST_SUPPORT = 5
LEAST_CONFIDENCE = 0.9

#: Characters before an identifier in which its context is looked for.
CONTEXT_CHARS = 60


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether up to 19 digits pass the Luhn check."""
    padded = F.lpad(digits, 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    return sum(F.substring(doubled if place % 2 == 0 else padded, place, 1).cast("int") for place in range(1, 20)) % 10 == 0


def is_valid(kind: Column, match: Column) -> Column:
    """Whether a match of the pattern of ``kind`` (its place in ``KINDS``) passes that kind's check."""
    digits = _digits(match)
    size = F.length(digits)
    return (
        F.when(kind == 1, match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"))
        .when(kind == 2, F.when(size.between(13, 19), passes_luhn(digits)).otherwise(False))
        .when(kind == 3, size.between(9, 15))
        .otherwise(True)
    )


def _spans(docs: DataFrame) -> DataFrame:
    """Every match of every pattern with its place, and one row without a match for each document.

    A text splits into the gaps between matches; the lengths of gaps and
    matches add up to where each match ends.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id"), F.monotonically_increasing_id().alias("row"), text.alias("text"))
    searched = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.arrays_zip(
                    F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match")
                ).alias("parts"),
            )
            for kind, pattern in enumerate(_PATTERNS)
        ]
    )
    may_hold = F.col("text").rlike(r"[0-9@]|[\[(]at[\])]")
    parts = (
        rows.select("doc_id", "row", F.explode_outer(F.when(may_hold, searched)).alias("found"))
        .select("doc_id", "row", "found.kind", F.posexplode_outer("found.parts").alias("place", "part"))
        .select(
            "doc_id",
            "row",
            "kind",
            "place",
            F.col("part.match").alias("match"),
            (F.length("part.gap") + F.coalesce(F.length("part.match"), F.lit(0))).alias("chars"),
            F.lower(F.substring("part.gap", -CONTEXT_CHARS, CONTEXT_CHARS)).alias("before"),
        )
        .where(F.col("match").isNotNull() | F.coalesce(F.col("kind") == 0, F.lit(True)))
    )
    ends = F.sum("chars").over(Window.partitionBy("row", "kind").orderBy("place"))
    return parts.withColumn("end", ends).select(
        "doc_id", "row", "kind", "match", (F.col("end") - F.length("match")).alias("start"), "end", "before"
    )


def known_kind(match: Column) -> Column:
    """The kind of a mention that a fixed pattern and its check accept as a whole, else null."""
    tests = [(kind, F.regexp_extract(match, f"^(?:{_PATTERNS[kind]})$", 0) != "") for kind in (0, 1, 3, 2)]
    return F.coalesce(*[F.when(whole & is_valid(F.lit(kind), match), F.lit(kind)) for kind, whole in tests])


def could_be(kind: Column, match: Column) -> Column:
    """Whether an unknown identifier has the general form of a kind."""
    size = F.length(_digits(match))
    address = match.rlike(r"@|[\[(]at[\])]")
    return (
        F.when(kind == 0, address)
        .when(kind == 1, ~address & match.rlike(r"^[0-9]+(\.[0-9]+){2,}$"))
        .when(kind == 2, ~address & size.between(12, 19))
        .otherwise(~address & size.between(7, 15))
    )


def trusted_patterns(contexts: DataFrame) -> DataFrame:
    """``pattern`` and the kind ``meant`` by patterns whose distinct identifiers are nearly all of that kind."""
    votes = contexts.groupBy("pattern").agg(
        F.count("*").alias("identifiers"), *[F.count_if(F.col("kind") == k).alias(KINDS[k]) for k in range(len(KINDS))]
    )
    most = F.greatest(*KINDS)
    return votes.where((most >= LEAST_SUPPORT) & (most >= F.col("identifiers") * LEAST_CONFIDENCE)).select(
        "pattern", F.coalesce(*[F.when(F.col(name) == most, F.lit(k)) for k, name in enumerate(KINDS)]).alias("meant")
    )


def learned_kinds(mentions: DataFrame) -> DataFrame:
    """``pattern``, ``identifier`` and ``kind`` of the unknown identifiers that trusted patterns reveal.

    ``mentions`` has ``pattern``, ``identifier`` and ``kind`` (null if
    unknown).  Patterns are scored over all their identifiers, and unknown
    identifiers over all trusted patterns that they follow: they take the kind
    that most of those mean.  A kind learned under one pattern counts for every
    other pattern of the identifier, so trust spreads along chains.  Kinds are
    only added, and the rounds end when none is.
    """
    edges = stored(mentions.distinct(), "contexts")
    unknown = edges.where("kind is null").drop("kind")
    learned = edges.sparkSession.createDataFrame([], "identifier string, learned int")
    while True:
        trusted = trusted_patterns(
            edges.join(learned, "identifier", "left").select("pattern", "identifier", F.coalesce("kind", "learned").alias("kind"))
        )
        revealed = stored(unknown.join(trusted, "pattern").where(could_be(F.col("meant"), F.col("identifier"))), "revealed")
        new = revealed.join(learned, "identifier", "left_anti").groupBy("identifier").agg(F.mode("meant", True).alias("learned"))
        new = stored(new, "learned")
        if new.isEmpty():
            return revealed.join(learned.withColumnRenamed("learned", "meant"), ["identifier", "meant"]).select(
                "pattern", "identifier", F.col("meant").alias("kind")
            )
        learned = learned.unionByName(new)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``learned`` spans of every document.

    Both are arrays of ``kind`` (place in ``KINDS``), ``start`` and ``end`` in
    characters, end exclusive, in order.  ``base`` holds what the fixed
    patterns find, kind by kind; ``learned`` what contexts add.  A null or
    empty text has no spans.  Rows with equal ids are searched each.
    """
    spans = stored(_spans(docs), "spans")
    last_words = F.regexp_extract("before", r"([\p{L}'-]{1,20}[^\p{L}\p{N}]{1,3}[\p{L}'-]{1,20})[^\p{L}\p{N}]{0,3}$", 1)
    mentions = spans.where(F.col("kind") == _MENTIONS).select(
        "doc_id",
        "row",
        "start",
        "end",
        F.regexp_replace(last_words, r"[^\p{L}\p{N}]+", " ").alias("pattern"),
        F.lower("match").alias("identifier"),
        known_kind(F.col("match")).alias("kind"),
    ).where("pattern <> ''")
    learned = learned_kinds(mentions.select("pattern", "identifier", "kind"))
    found = mentions.drop("kind").join(learned, ["pattern", "identifier"])
    base = spans.where(F.coalesce(F.col("kind") < _MENTIONS, F.lit(True)))
    base = base.withColumn("valid", F.col("match").isNotNull() & is_valid(F.col("kind"), F.col("match")))
    every = base.select("doc_id", "row", "kind", "start", "end", "valid", F.lit(False).alias("new")).unionByName(
        found.select("doc_id", "row", "kind", "start", "end", F.lit(True).alias("valid"), F.lit(True).alias("new"))
    )
    span = F.struct("kind", "start", "end")
    return every.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.sort_array(F.collect_list(F.when(F.col("valid") & ~F.col("new"), span))).alias("base"),
        F.sort_array(F.collect_list(F.when(F.col("new"), span))).alias("learned"),
    ).drop("row")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts, a digest of the fixed patterns' spans, and all spans."""
    spans = personal_data(read_table(spark, base_dir, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{n}") for k, n in enumerate(KINDS)]
    return spans.select(
        "doc_id",
        *counts,
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.sort_array(F.array_union("base", "learned"))).alias("spans"),
    )
