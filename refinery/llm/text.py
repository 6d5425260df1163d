"""Small text helpers shared by the operators; most run inside Python workers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

SPACE = 32
#: Rows that a Python worker gets at once when rows are whole texts.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a
#: space; bytes of longer characters stay.
_PLAIN = bytes(
    c if c >= 128 or chr(c).isalnum() else SPACE for c in bytes(range(256)).lower()
)


def use_small_batches(spark: SparkSession) -> None:
    """Lets the session's Python workers get at most ``BATCH_ROWS`` rows at once, for jobs on long texts.

    Texts are held several times over on their way to a worker and back.
    """
    rows = int(spark.conf.get(_BATCH_SETTING))
    if not 0 < rows <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation; no words for a null text."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def ascii_split(text: str | None) -> list[bytes]:
    """Words between ASCII white space (space, tab to carriage return), as UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Per code point: its lower-case letter, or a space where it is no letter."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def text_blocks(texts: list[str | None], limit: int) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts in blocks of about ``limit`` characters: owners (positions in ``texts``) and pieces.

    A text longer than the limit is cut into pieces, so memory does not follow its length.
    """
    owners: list[int] = []
    pieces: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        text = text or ""
        for start in range(0, max(len(text), 1), limit):
            piece = text[start:start + limit]
            if pieces and size + len(piece) > limit:
                yield np.array(owners), pieces
                owners, pieces, size = [], [], 0
            owners.append(i)
            pieces.append(piece)
            size += len(piece)
    if pieces:
        yield np.array(owners), pieces


def text_slices(texts: pd.Series, limit: int) -> Iterator[pd.Series]:
    """Whole texts in slices of about ``limit`` characters, in order; a longer text makes a slice of its own."""
    part = texts.str.len().fillna(0).cumsum() // limit
    for _, found in texts.groupby(part.to_numpy(), sort=False):
        yield found
