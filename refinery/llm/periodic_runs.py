"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is a stretch of consecutive words with a smallest period (words that many places apart
are identical) which no neighbouring word extends. All runs of a text are found from the
common prefixes of its suffixes. Suffixes that are neighbours in sorted order are united by
decreasing common prefix, as in Kruskal's algorithm, into classes that keep their positions
in order. When two positions become neighbours in a class and lie no further apart than the
suffixes agree, the text between them repeats, which is the seed of a run: the distance is
its period, and its end is where the suffixes part.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.llm.text import ascii_split, text_slices

#: A run repeats at least so often, and has at least so many words.
TIMES = 4
SHORTEST = 6
#: Characters of text whose suffixes are sorted at once; a longer text is sorted whole.
SLICE_CHARS = 1 << 21
#: From so many new positions on, sorting a class anew is faster than inserting them.
FEW = 25

_FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def sorted_suffixes(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling on those not yet told apart."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    new = np.append(True, np.diff(codes[order]) != 0)
    rank = np.full(n + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied = order[~(new & np.append(new[1:], True))]
    width = 1
    while len(tied):
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + width, n)] + 1
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        old, places = rank[tied], np.arange(len(tied))
        new = np.append(True, np.diff(key) != 0)
        first = np.maximum.accumulate(np.where(np.append(True, np.diff(old) != 0), places, 0))
        rank[tied] = old + np.maximum.accumulate(np.where(new, places, 0)) - first
        tied = tied[~(new & np.append(new[1:], True))]
        width *= 2
    order = np.empty(n, np.int64)
    order[rank[:n]] = np.arange(n)
    return order


def common_prefixes(codes: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``(words in common, start, start of the suffix sorted before it)``, where at least ``least``."""
    order = sorted_suffixes(codes)
    before, starts = order[:-1], order[1:]
    padded = np.append(codes, np.full(least, -1))
    for k in range(least):
        # Only the last suffix can reach the padding, so two suffixes never agree on it.
        alike = padded[before + k] == padded[starts + k]
        before, starts = before[alike], starts[alike]
    in_text = np.argsort(starts)
    words = padded.tolist()
    found, common, last = [], 0, -2
    for start, other in zip(starts[in_text].tolist(), before[in_text].tolist()):
        # One word further on, suffixes agree on at most one word less.
        common = max(common - 1, least) if start == last + 1 else least
        while words[start + common] == words[other + common]:
            common += 1
        found.append((common, start, other))
        last = start
    return found


def _unite(large: list[int], small: list[int]) -> list[tuple[int, int]]:
    """Adds the positions of ``small`` to ``large``; returns new neighbours from different lists."""
    neighbours, gap, last = [], -1, 0
    for position in small:
        at = bisect(large, position)
        if at != gap:
            if 0 <= gap < len(large):
                neighbours.append((last, large[gap]))
            if at:
                neighbours.append((large[at - 1], position))
            gap = at
        last = position
    if gap < len(large):
        neighbours.append((last, large[gap]))
    if len(small) < FEW:
        for position in small:
            insort(large, position)
    else:
        large += small
        large.sort()
    return neighbours


def find_runs(codes: np.ndarray, times: int = TIMES, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` among numbered words, by start, then period.

    Texts may follow one another if no number occurs in two of them. A run has at least
    ``shortest`` words and ``times`` (2 or more) times its period.
    """
    if len(codes) < shortest:
        return []
    # A run's words from its second period on are what the suffixes of its seed have in common.
    least = min(max((times - 1) * period, shortest - period) for period in range(1, shortest + 1))
    classes: dict[int, list[int]] = {}
    starts: dict[tuple[int, int], int] = {}
    for common, *pair in sorted(common_prefixes(codes, least), reverse=True):
        small, large = sorted((classes.get(p) or [p] for p in pair), key=len)
        for left, right in _unite(large, small):
            period = right - left
            if common >= (times - 1) * period and common + period >= shortest:
                run = (right + common, period)
                starts[run] = min(left, starts.get(run, left))
        for position in (*small, *pair):
            classes[position] = large
    return sorted((start, end - start, period) for (end, period), start in starts.items())


def runs_of_texts(texts: list[list[bytes]], times: int = TIMES, shortest: int = SHORTEST) -> list[list[tuple]]:
    """The runs of every text, given as its words."""
    codes, ends = [], []
    for words in texts:
        numbers: dict[bytes, int] = {}
        first = len(codes)
        codes += [first + numbers.setdefault(word, len(numbers)) for word in words]
        ends.append(len(codes))
    found: list[list[tuple]] = [[] for _ in texts]
    for start, length, period in find_runs(np.array(codes, np.int64), times, shortest):
        text = bisect(ends, start)
        found[text].append((start - (ends[text - 1] if text else 0), length, period))
    return found


def collapse(words: list[bytes], runs: list[tuple]) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:max(start, at)]
        at = max(at, end)
    return kept + words[at:]


def periodic_runs(text: Column, times: int = TIMES, shortest: int = SHORTEST) -> Column:
    """Struct of a text's ``runs`` (start and length in words, and period) and its ``collapsed`` text.

    Words are what ASCII white space separates. The collapsed text keeps one period of every
    run, joined by single spaces. A null or empty text has no runs and an empty collapsed text.
    """

    @F.pandas_udf(_FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for part in text_slices(texts, SLICE_CHARS):
            words = [ascii_split(text) for text in part]
            for own, runs in zip(words, runs_of_texts(words, times, shortest)):
                rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs],
                             b" ".join(collapse(own, runs) if runs else own).decode()))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return find(text)
