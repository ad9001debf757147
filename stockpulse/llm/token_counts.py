"""Token counts by the best unigram segmentation, shared along a trie.

A text is cut into words, each with the space before it.  The best
segmentation of a word into vocabulary pieces is the one of least total cost,
found by a forward pass over its prefixes.  Words share prefixes, so distinct
words are kept in a trie: every node stores the least cost and the number of
tokens of its prefix, computed once, and the last node of a word has its count.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockpulse.llm.batches import in_pieces
from stockpulse.sources.tables import read_table

#: Trie nodes and word counts that a task holds before it starts afresh; words of more bytes are not kept.
MOST_NODES = 2_000_000
MOST_KEPT_BYTES = 200

#: Costs are multiples of this; what a sum of costs leaves over is its number of tokens.
TOKEN_UNIT = 1 << 32


def piece_costs(ranks_file: str) -> dict[bytes, int]:
    """What each vocabulary piece adds to a segmentation: its cost times ``TOKEN_UNIT``, plus one for the token.

    The file lists pieces in base64 with their ranks, frequent ones first.
    Probabilities follow Zipf's law: a piece of rank ``r`` among ``n`` has the
    probability ``1 / ((r + 1) * ln n)``; its cost is the negative logarithm in
    thousandths.  Sums of whole numbers compare by cost and then by the number
    of tokens.  Ends of pieces that are no pieces themselves are listed with 0,
    so that a search backwards knows when to stop.
    """
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in file if line.strip())}
    scale = math.log(max(len(ranks), 3))
    ends = {piece[start:]: 0 for piece in ranks for start in range(1, len(piece))}
    return ends | {piece: round(1000 * math.log((rank + 1) * scale)) * TOKEN_UNIT + 1 for piece, rank in ranks.items()}


class TokenTrie(dict):
    """The number of tokens of each word, computed at first sight.

    Nodes are numbered; ``nodes`` holds the sum of the best segmentation of each
    node's prefix, and ``edges`` leads from a node and a byte to the next node.
    Among segmentations of equal cost the one with fewer tokens counts.
    """

    def __init__(self, costs: dict[bytes, int]):
        super().__init__()
        self.costs = costs
        self.nodes: list[int] = [0]
        self.edges: dict[int, int] = {}

    def best(self, data: bytes, end: int, sums: list[int]) -> int:
        """The least sum for ``data[:end]``, given those of all shorter prefixes."""
        get, found = self.costs.get, math.inf
        for start in range(end - 1, -1, -1):
            cost = get(data[start:end])
            if cost is None:
                break
            if cost and sums[start] + cost < found:
                found = sums[start] + cost
        return found

    def __missing__(self, word: str) -> int:
        data = word.encode()
        sums = [0]
        if len(data) > MOST_KEPT_BYTES:
            for end in range(1, len(data) + 1):
                sums.append(self.best(data, end, sums))
            return sums[-1] % TOKEN_UNIT
        if len(self.nodes) > MOST_NODES:
            self.clear()
            self.nodes, self.edges = [0], {}
        nodes, edges, node = self.nodes, self.edges, 0
        for end, byte in enumerate(data, 1):
            edge = node << 8 | byte
            node = edges.get(edge)
            if node is None:
                node = edges[edge] = len(nodes)
                nodes.append(self.best(data, end, sums))
            sums.append(nodes[node])
        tokens = self[word] = sums[-1] % TOKEN_UNIT
        return tokens


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row's whole text.

    The vocabulary must hold every single byte.  Words are what single spaces
    part, so other white space belongs to words and is counted.  A null or
    empty text has no words and no tokens.  Other columns are ignored.
    """
    costs = docs.sparkSession.sparkContext.broadcast(piece_costs(ranks_file))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, later = TokenTrie(costs.value), TokenTrie(costs.value)
        for batch in in_pieces(batches):
            words, tokens = [], []
            for text in batch.column("text").to_pylist():
                parts = text.split(" ") if text else []
                words.append(len(parts))
                tokens.append(first[parts[0]] + sum(map(later.__getitem__, [" " + p for p in parts[1:]])) if parts else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text").mapInArrow(
        count, "doc_id bigint, n_words bigint, n_tokens bigint"
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all ``documents``."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, base_dir, "documents"), ranks_file)
