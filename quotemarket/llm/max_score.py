"""Block-Max MaxScore: top-k retrieval on one shard, without decompressing most blocks of its long posting lists.

Posting lists are sorted by their maximum score contribution. Lists whose combined upper bound is below the score
threshold are non-essential: they generate no candidates and only complete the scores of existing ones. Their block
maxima prune a candidate before its block is read (Turtle and Flood, "Query Evaluation: Strategies and Optimizations";
Chakrabarti, Chaudhuri and Ganti, "Interval-Based Pruning for Top-k Processing over Compressed Lists").
"""

import math
from dataclasses import dataclass

import numpy as np

from quotemarket.llm.postings import Shard


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, so that scores and ties don't depend on summation order.

    ``documents`` and ``terms`` are corpus-wide totals. ``k1_tenths`` and ``b_percent`` are the standard k1 and b
    parameters, scaled to integers.
    """

    documents: int
    terms: int
    k1_tenths: int
    b_percent: int

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )

    def weight(self, doc_freq: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(
            1000 * math.log((2 * self.documents + 2) / (2 * doc_freq + 1))
        )

    def damping(self, doc_length: int) -> int:
        """Return the length-normalized k1, in thousandths: the term frequency that scores half the term's weight."""
        return self.k1_tenths * (
            100
            - self.b_percent
            + self.b_percent * doc_length * self.documents // self.terms
        )


class Searcher:
    """Runs queries against one shard. ``blocks_read`` counts the blocks decompressed across all queries."""

    def __init__(self, shard: Shard, scoring: Bm25):
        self._shard, self.blocks_read = shard, 0
        self._damping = np.array(
            [scoring.damping(length) for length in shard.lengths.tolist()]
        )
        blocks, docs, frequencies = shard.peaks()
        # The last entry is a zero sentinel for block -1, which marks a position past the end of a posting list.
        self._block_maxima = np.zeros(shard.first_blocks[-1] + 1, np.int64)
        np.maximum.at(self._block_maxima, blocks, self._millionths(docs, frequencies))
        self._list_maxima = np.maximum.reduceat(
            self._block_maxima, shard.first_blocks[:-1]
        )

    def best(
        self, query: dict[bytes, int], k: int, threshold: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` document ids and scores that reach ``threshold``. ``query`` maps terms to weights."""
        list_ids = self._shard.lists
        terms = [
            (list_ids[term], weight)
            for term, weight in query.items()
            if term in list_ids
        ]
        terms.sort(key=lambda term: term[1] * self._list_maxima[term[0]])
        upper_bounds = np.cumsum(
            [0, *(weight * self._list_maxima[list_id] for list_id, weight in terms)]
        )
        scores = np.zeros(len(self._damping), np.int64)

        # Partial scores are lower bounds, so each list can raise the threshold and make the next one non-essential.
        while upper_bounds[len(terms)] >= threshold:
            list_id, weight = terms.pop()
            docs = self._add(
                scores,
                weight,
                np.arange(*self._shard.first_blocks[list_id : list_id + 2]),
            )
            threshold = _update_score_threshold(threshold, scores[docs], k)
        threshold = _update_score_threshold(threshold, scores, k)
        docs = np.flatnonzero(scores + upper_bounds[len(terms)] >= threshold)

        docs = self._completed(scores, docs, terms, k, threshold)
        docs = docs[np.lexsort((self._shard.doc_ids[docs], -scores[docs]))[:k]]
        return self._shard.doc_ids[docs], scores[docs]

    def _completed(
        self,
        scores: np.ndarray,
        docs: np.ndarray,
        terms: list[tuple],
        k: int,
        threshold: int,
    ) -> np.ndarray:
        """Add the non-essential lists to the candidates' scores and return the candidates that reach the threshold."""
        max_remaining = np.zeros(len(docs), np.int64)
        for list_id, weight in terms if len(docs) else ():
            max_remaining += (
                weight * self._block_maxima[self._shard.blocks_at(list_id, docs)]
            )
        for list_id, weight in reversed(terms):
            is_competitive = scores[docs] + max_remaining >= threshold
            if not is_competitive.any():
                break
            docs = docs[is_competitive]
            blocks = self._shard.blocks_at(list_id, docs)
            max_remaining = (
                max_remaining[is_competitive] - weight * self._block_maxima[blocks]
            )
            if blocks[0] >= 0:
                self._add(scores, weight, np.unique(blocks[blocks >= 0]))
                threshold = _update_score_threshold(threshold, scores[docs], k)
        return docs[scores[docs] >= threshold]

    def _add(self, scores: np.ndarray, weight: int, blocks: np.ndarray) -> np.ndarray:
        self.blocks_read += len(blocks)
        docs, frequencies = self._shard.read(blocks)
        scores[docs] += weight * self._millionths(docs, frequencies)
        return docs

    def _millionths(self, docs: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return the BM25 term frequency factor for each document, in millionths."""
        return 10**9 * frequencies // (1000 * frequencies + self._damping[docs])


def _update_score_threshold(threshold: int, scores: np.ndarray, k: int) -> int:
    """Return the ``k``-th highest score if it exceeds ``threshold``, otherwise ``threshold``."""
    higher_scores = scores[scores > threshold]
    return (
        threshold
        if len(higher_scores) < k
        else int(np.partition(higher_scores, -k)[-k])
    )
