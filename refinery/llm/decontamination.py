"""Finds test items inside training documents: BM25 search, then a check of the overlap.

The test items are the index and every passage of every document is a query. An item's
BM25 weights are divided by their sum, so a score is the share of the item that a passage
covers, and one threshold suits short and long items. Upper bounds per block of items drop
nearly all passages at once; the rest go through block-max WAND, which retrieves every item
at or over the threshold. An item counts as leaked if its question and its answer both
overlap the passage by word shingles.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.text import plain_words

#: Items in one broadcast index; more items are searched block by block, over all documents.
ITEMS_PER_INDEX = 5_000
#: Blocks of items with bounds of their own, and how many of them one first bound covers.
BLOCKS = 256
BLOCKS_AT_FIRST = 4
MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
SHINGLE_WORDS = 5
K1, B = 1.2, 0.75
_HALVES_AT_ONCE = 512

HIT = "doc_id long, item_id long, score double, first_word int, question_overlap double, answer_overlap double"


def shingles(words: list[bytes], width: int) -> set[bytes]:
    """Runs of ``width`` words; the whole sequence if it is shorter, none if it is empty."""
    return {b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of a part's shingles that the passage holds; 1 for an empty part."""
    wanted = shingles(part, SHINGLE_WORDS)
    held = shingles(passage, min(SHINGLE_WORDS, max(1, len(part))))
    return len(wanted & held) / len(wanted) if wanted else 1.0


@dataclass
class Posting:
    """An item list of one term, with the greatest weight in each block of items."""

    items: list[int]
    weights: list[float]
    block_max: dict[int, float]
    at: int = 0
    best: float = field(init=False)

    def __post_init__(self) -> None:
        self.best = max(self.weights)


class ItemIndex:
    """Inverted index of items ``(item_id, question, answer)``."""

    def __init__(self, items: list[tuple[int, str | None, str | None]]):
        parts = [(key, plain_words(q), plain_words(a)) for key, q, a in items]
        # Items shorter than a shingle would be found everywhere. By length, blocks are alike.
        self.items = sorted((p for p in parts if len(p[1]) + len(p[2]) >= SHINGLE_WORDS),
                            key=lambda p: len(p[1]) + len(p[2]))
        lengths = [len(q) + len(a) for _, q, a in self.items]
        self.half = max([SHINGLE_WORDS, *lengths])
        mean = sum(lengths) / max(1, len(lengths))
        counts = [Counter(q + a) for _, q, a in self.items]
        holders = Counter(word for c in counts for word in c)
        self.words = {word: i + 1 for i, word in enumerate(sorted(holders))}
        self.per_block = max(1, -(-len(self.items) // BLOCKS))
        self.bounds = np.zeros((len(self.words) + 1, -(-len(self.items) // self.per_block)), np.float32)
        lists: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for i, (count, length) in enumerate(zip(counts, lengths)):
            weights = {w: np.log(1 + (len(counts) - holders[w] + 0.5) / (holders[w] + 0.5))
                       * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean)) for w, n in count.items()}
            total = sum(weights.values())
            for word, weight in weights.items():
                term, block = self.words[word], i // self.per_block
                lists[term].append((i, weight / total))
                self.bounds[term, block] = max(self.bounds[term, block], weight / total)
        self.lists = dict(lists)
        groups = range(0, self.bounds.shape[1], BLOCKS_AT_FIRST)
        self.first_bounds = (np.maximum.reduceat(self.bounds, groups, axis=1) if groups else self.bounds)

    def passages(self, words: list[bytes], min_score: float) -> Iterator[tuple[int, np.ndarray]]:
        """Overlapping passages that some block's bound lets through: first word, known terms.

        A passage is two halves as long as the longest item, so any item fits into one.
        """
        terms = np.fromiter((self.words.get(w, 0) for w in words), np.int64, len(words))
        places = np.flatnonzero(terms)
        halves = -(-len(words) // self.half)
        for first in range(0, max(halves - 1, 1), _HALVES_AT_ONCE):
            last = min(first + _HALVES_AT_ONCE + 1, halves)
            near = places[slice(*np.searchsorted(places, (first * self.half, last * self.half)))]
            if not len(near):
                continue
            pairs = np.unique((near // self.half - first) * len(self.bounds) + terms[near])
            half, term = np.divmod(pairs, len(self.bounds))
            own, starts = np.unique(half, return_index=True)
            bounds = np.zeros((last - first + 1, self.first_bounds.shape[1]), np.float32)
            bounds[own] = np.add.reduceat(self.first_bounds[term], starts)
            for at in np.flatnonzero((bounds[:-1] + bounds[1:]).max(axis=1) >= min_score).tolist():
                if at < last - first - 1 or halves == 1:
                    yield (first + at) * self.half, np.unique(term[(half == at) | (half == at + 1)])

    def retrieve(self, terms: np.ndarray, min_score: float) -> list[tuple[int, float]]:
        """All items with a score of ``min_score`` or more for these terms, by block-max WAND."""
        if self.bounds[terms].sum(axis=0).max() < min_score - 1e-5:
            return []
        lists = [Posting([i for i, _ in self.lists[t]], [w for _, w in self.lists[t]],
                         {b: float(m) for b, m in enumerate(self.bounds[t]) if m}) for t in terms.tolist()]
        found = []
        while True:
            lists = sorted((p for p in lists if p.at < len(p.items)), key=lambda p: p.items[p.at])
            bound, pivot = 0.0, None
            for posting in lists:
                bound += posting.best
                if bound >= min_score:
                    pivot = posting.items[posting.at]
                    break
            if pivot is None:
                return found
            block = pivot // self.per_block
            here = [p for p in lists if p.items[p.at] <= pivot]
            if sum(p.block_max.get(block, 0.0) for p in lists if p.items[p.at] < (block + 1) * self.per_block) < min_score:
                target = (block + 1) * self.per_block
            else:
                target = pivot
            for posting in here if target == pivot else lists:
                while posting.at < len(posting.items) and posting.items[posting.at] < target:
                    posting.at += 1
            if target == pivot:
                score = 0.0
                for posting in lists:
                    if posting.at < len(posting.items) and posting.items[posting.at] == pivot:
                        score += posting.weights[posting.at]
                        posting.at += 1
                if score >= min_score:
                    found.append((pivot, score))

    def leaks(self, text: str | None, min_score: float, min_overlap: float) -> list[tuple]:
        """Leaked items of one text, each with its best passage."""
        words, best = plain_words(text), {}
        for start, terms in self.passages(words, min_score - 1e-5) if self.items else ():
            passage = words[start:start + 2 * self.half]
            for i, score in self.retrieve(terms, min_score - 1e-9):
                key, question, answer = self.items[i]
                shares = overlap(question, passage), overlap(answer, passage)
                if min(shares) >= min_overlap and score > best.get(key, (0, -1.0))[1]:
                    best[key] = (key, score, start, *shares)
        return list(best.values())


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE,
               min_overlap: float = MIN_OVERLAP, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row and test item found in it, with the best passage.

    ``items`` has ``item_id, question, answer``; items of fewer than five words are not
    searched, and an empty answer always overlaps. Columns: ``HIT``. Null and empty texts
    hold no item.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = spark.createDataFrame([], HIT)
    stream = map(tuple, items.select("item_id", "question", "answer").toLocalIterator())
    while block := list(islice(stream, ITEMS_PER_INDEX)):
        index = spark.sparkContext.broadcast(ItemIndex(block))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = [(key, *leak) for key, value in zip(batch["doc_id"], batch["text"])
                        for leak in index.value.leaks(value, min_score, min_overlap)]
                yield pd.DataFrame(hits, columns=[c.split()[0] for c in HIT.split(", ")]).astype(
                    {"doc_id": "Int64", "item_id": "Int64"})

        found = found.union(rows.mapInPandas(search, HIT))
    return found
