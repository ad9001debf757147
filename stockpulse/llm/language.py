"""Language identification word by word, for texts that switch languages.

A linear-chain conditional random field labels every word.  A word speaks for
a language by its beginnings and endings, its character runs and whether it is
a common word of the language; learned transitions say how seldom a text
changes language between two words.  The forward-backward algorithm gives each
word's probability of each language, and a document's language is the one with
the highest mean.

The field is trained on excerpts of labelled documents, joined into chains that
switch languages, so that transitions can be learned from documents that are
labelled as a whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.batches import in_pieces
from stockpulse.sources.tables import read_table

#: Excerpts taken for training from each language, and the characters of each.
EXCERPTS = 600
EXCERPT_CHARS = 600

#: Common words of each language in the lexicon.
LEXICON_WORDS = 300

#: Words in a chain; longer texts are several chains.
CHAIN_WORDS = 64

#: Words of one language in a row in training chains, at least and at most.
RUN_WORDS = (6, 40)

PASSES = 40
UNKNOWN = "und"

_HASHED = 1 << 15
_WORD = regex.compile(r"\p{L}+")  # fractions and circled digits are no letters


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    return _WORD.findall((text or "").lower())


@dataclass
class LanguageModel:
    """Weights of a trained field; ``languages`` names its labels."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray  # feature by language
    transitions: np.ndarray  # from language by to language, in logs


def feature_table(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all words, and the word that each belongs to.

    Features are the runs of two and three characters, the edges of the word
    included, its first and last four characters with the edge, and its entry
    in the lexicon.
    """
    text = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = ends[owner] - np.arange(len(text))  # characters of the word from here on
    runs = [text]
    for n in (2, 3, 4):
        runs.append((runs[-1][:-1] * 1_000_003 + text[n - 1 :]) % 2_147_483_647)
    tables, owners = [], []
    for n, places in ((2, left[:-1] >= 2), (3, left[:-2] >= 3), (4, (left[:-3] == 4) | (left == sizes[owner])[:-3] & (left[:-3] > 4))):
        tables.append(runs[n - 1][places] % _HASHED)
        owners.append(owner[: len(places)][places])
    entries = np.fromiter((lexicon.get(word, -1) for word in words), np.int64, len(words))
    tables.append(entries[entries >= 0] + _HASHED)
    owners.append(np.flatnonzero(entries >= 0))
    return np.concatenate(tables), np.concatenate(owners)


def word_scores(weights: np.ndarray, table: np.ndarray, owner: np.ndarray, words: int) -> np.ndarray:
    """The sum of the weights of each word's features, by language."""
    return np.stack([np.bincount(owner, column[table], words) for column in np.ascontiguousarray(weights.T)], axis=1)


def marginals(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: each word's probabilities and the expected number of each transition.

    ``scores`` is chain by word by language; words from ``lengths`` on are padding.
    """
    chains, steps, labels = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    forward = np.empty_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        now = forward[:, t - 1] @ move * emit[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    backward = np.ones((chains, labels))
    joint = np.zeros((labels, labels))
    probability = forward.copy()
    for t in range(steps - 1, 0, -1):
        inside = (lengths > t)[:, None]
        ahead = emit[:, t] * backward
        pairs = forward[:, t - 1, :, None] * move * ahead[:, None, :]
        joint += (pairs / pairs.sum(axis=(1, 2), keepdims=True) * inside[:, :, None]).sum(axis=0)
        now = ahead @ move.T
        backward = np.where(inside, now / now.sum(axis=1, keepdims=True), 1.0)
        both = forward[:, t - 1] * backward
        probability[:, t - 1] = np.where(inside, both / both.sum(axis=1, keepdims=True), forward[:, t - 1])
    return probability, joint


def train(texts: list[str], languages: list[str], seed: int = 0) -> LanguageModel:
    """Fit a field to texts that are each in one language."""
    names = sorted(set(languages))
    pools = [[w for text, lang in zip(texts, languages, strict=True) if lang == name for w in words_of(text)] for name in names]
    common = [w for pool in pools for w, n in Counter(pool).most_common(LEXICON_WORDS) if n > 2]
    lexicon = {word: place for place, word in enumerate(dict.fromkeys(common))}
    model = LanguageModel(names, lexicon, np.zeros((_HASHED + len(lexicon), len(names))), np.zeros((len(names),) * 2))
    words, labels, random = [], [], np.random.default_rng(seed)
    left = [len(pool) for pool in pools]
    while any(left):  # runs of random length from random languages until all words are used
        label = int(random.choice(np.flatnonzero(left)))
        size = min(int(random.integers(*RUN_WORDS)), left[label])
        words += pools[label][left[label] - size : left[label]]
        labels += [label] * size
        left[label] -= size
    if not words or len(names) < 2:
        return model
    index: dict[str, int] = {}
    ids = np.array([index.setdefault(word, len(index)) for word in words])
    table, owner = feature_table(list(index), lexicon)
    whole = len(ids) // CHAIN_WORDS * CHAIN_WORDS or len(ids)
    ids = ids[:whole].reshape(-1, min(CHAIN_WORDS, whole))
    truth = np.eye(len(names))[np.array(labels)[:whole]].reshape(*ids.shape, -1)
    lengths = np.full(len(ids), ids.shape[1])
    seen = np.einsum("cti,ctj->ij", truth[:, :-1], truth[:, 1:])
    steps = [np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)]
    for _ in range(PASSES):
        scores = word_scores(model.weights, table, owner, len(index))[ids]
        probability, joint = marginals(scores, model.transitions, lengths)
        error = (truth - probability).reshape(-1, len(names))
        by_word = np.stack([np.bincount(ids.ravel(), e, len(index)) for e in error.T], axis=1)
        by_feature = np.stack([np.bincount(table, e[owner], len(model.weights)) for e in by_word.T], axis=1)
        slopes = (by_feature - 0.1 * model.weights, seen - joint - 0.1 * model.transitions)
        for values, slope, step in zip((model.weights, model.transitions), slopes, steps, strict=True):
            step += slope**2
            values += 0.3 * slope / np.sqrt(step)
    return model


def document_probabilities(model: LanguageModel, texts: list[str | None]) -> np.ndarray:
    """Mean probability of each language over the words of each text; zeros for a text without letters."""
    index: dict[str, int] = {}
    lists = [[index.setdefault(w, len(index)) for w in words_of(text)] for text in texts]
    result = np.zeros((len(texts), len(model.languages)))
    if not index or not model.languages:
        return result
    by_word = word_scores(model.weights, *feature_table(list(index), model.lexicon), len(index))
    owner, chains = [], []
    for place, ids in enumerate(lists):
        for start in range(0, len(ids), CHAIN_WORDS):
            owner.append(place)
            chains.append(ids[start : start + CHAIN_WORDS])
    lengths = np.array([len(c) for c in chains])
    inside = np.arange(CHAIN_WORDS) < lengths[:, None]
    padded = np.zeros(inside.shape, np.int64)
    padded[inside] = np.concatenate(chains)
    probability, _ = marginals(by_word[padded], model.transitions, lengths)
    np.add.at(result, np.array(owner), (probability * inside[:, :, None]).sum(axis=1))
    return result / np.maximum(1, np.array([len(ids) for ids in lists]))[:, None]


def training_excerpts(labelled: DataFrame, excerpts: int = EXCERPTS, chars: int = EXCERPT_CHARS) -> DataFrame:
    """Up to ``excerpts`` excerpts for each ``lang``, from places in the texts that depend on their hashes.

    Copies of a text count once.
    """
    mark = F.xxhash64("text", "lang")
    start = F.pmod(mark, F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    marked = labelled.where("text is not null and lang is not null").select(
        "lang", mark.alias("mark"), F.substring(F.col("text"), start.cast("int"), F.lit(chars)).alias("text")
    )
    # Hashes are ranked without their texts, so that finding copies moves little.
    # First within small shares of each language, so that one task ranks a bounded number of excerpts.
    share = F.row_number().over(Window.partitionBy("lang", F.pmod("mark", F.lit(64))).orderBy("mark"))
    whole = F.row_number().over(Window.partitionBy("lang").orderBy("mark"))
    few = marked.select("lang", "mark").distinct().withColumn("place", share).where(F.col("place") <= excerpts)
    chosen = few.withColumn("place", whole).where(F.col("place") <= excerpts).select("lang", "mark")
    return marked.join(F.broadcast(chosen), ["lang", "mark"]).distinct().select("text", "lang")


def train_on(labelled: DataFrame, excerpts: int = EXCERPTS) -> LanguageModel:
    """Fit a field to a bounded sample of a table with ``text`` and ``lang``."""
    rows = sorted(training_excerpts(labelled, excerpts).collect())
    return train([row["text"] for row in rows], [row["lang"] for row in rows])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row's whole text.

    Without letters, or if the model knows no language, the language is
    ``und`` with score 0.  Only the text counts; equal texts get equal results.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*held.value.languages, UNKNOWN]
        for batch in in_pieces(batches):
            means = document_probabilities(held.value, batch.column("text").to_pylist())
            scores = means.max(axis=1, initial=0)
            best = np.where(scores > 0, means.argmax(axis=1) if means.shape[1] else 0, len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([names[b] for b in best], pa.string()), pa.array(np.minimum(scores, 1.0))],
                ["doc_id", "lang_pred", "score"],
            )

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(label, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, for measuring accuracy."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document of ``documents``, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    model = train_on(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
