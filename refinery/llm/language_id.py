"""Language identification with bit-sliced Bloom filters of character n-grams.

Training counts letter n-grams per language and keeps those that make up at least
``MIN_SHARE`` of the language's n-grams, so a language has at most ``1 / MIN_SHARE`` of
them, whatever the size of the corpus. All languages share one filter: each slot holds a
bitmask of languages, and the AND of an n-gram's slots names every language that contains
it. A text goes to the language with the highest share of its n-grams, after taking out
the false positives expected from how full that language's slice is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.text import SPACE, letter_table, text_blocks
from refinery.session import ensure_checkpoint_dir

GRAM = 4
MIN_SHARE = 2e-5
#: Slots and hashes per n-gram: about 0.2% false positives with a full set of n-grams.
SLOT_BITS = 20
HASHES = 3
BLOCK_CHARS = 1 << 17
UNKNOWN = "und"

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


@dataclass(frozen=True)
class LanguageFilter:
    """Languages by bit (most frequent first), 64 to a plane, and the slots' bitmasks."""

    languages: list[str]
    slots: np.ndarray
    false_rates: np.ndarray


def letter_grams(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the pieces' letters (runs of others count as one space), with owners."""
    codes = letter_table()[np.frombuffer("".join(f" {p} " for p in pieces)
                                         .encode("utf-32-le", "replace"), np.uint32)]
    owner = np.repeat(np.arange(len(pieces)), [len(p) + 2 for p in pieces])
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep].astype(np.uint64), owner[keep]
    # A window may lack its last letter, so that a text of one letter still has an n-gram.
    n = len(codes) - GRAM + 2
    codes, owner = np.append(codes, np.uint64(0)), np.append(owner, -1)
    hashed = np.zeros(n, np.uint64)
    for j in range(GRAM - 1):
        hashed = hashed * _MIX[0] + codes[j:n + j]
    last = np.where(owner[GRAM - 1:] == owner[:n], codes[GRAM - 1:], np.uint64(0))
    hashed = hashed * _MIX[0] + last
    whole = (owner[GRAM - 2:n + GRAM - 2] == owner[:n]) & (codes[1:n + 1] != SPACE)
    hashed ^= hashed >> np.uint64(31)
    return (hashed * _MIX[1])[whole], owner[:n][whole]


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    step = (grams >> np.uint64(32)) | np.uint64(1)
    for k in range(HASHES):
        yield ((grams + np.uint64(k) * step) >> np.uint64(7)) & np.uint64((1 << SLOT_BITS) - 1)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilter:
    """Learn the filters from rows with a non-null language.

    Null or letterless texts add nothing; without any n-gram every text is ``und``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for _, pieces in text_blocks(list(texts), BLOCK_CHARS):
                    grams, seen = np.unique(letter_grams(pieces)[0], return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": grams.view(np.int64), "n": seen})

    counts = (labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
              .select(F.col(text).alias("text"), F.col(lang).alias("lang"))
              .mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    ensure_checkpoint_dir(labelled.sparkSession)
    counts = counts.checkpoint()
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda name: (-totals[name], name))
    least = F.create_map(*[F.lit(x) for name in languages
                           for x in (name, totals[name] * MIN_SHARE)]) if languages else None
    planes = max(1, -(-len(languages) // 64))
    slots = np.zeros((planes, 1 << SLOT_BITS), np.uint64)
    if languages:
        frequent = counts.where(F.col("n") >= least[F.col("lang")]).select("lang", "gram").toPandas()
        for i, name in enumerate(languages):
            grams = frequent.loc[frequent["lang"] == name, "gram"].to_numpy(np.int64)
            for at in _slots(grams.view(np.uint64)):
                slots[i // 64, at] |= np.uint64(1 << (i % 64))
    full = [np.mean((slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1))
            for i in range(len(languages))]
    return LanguageFilter(languages, slots, np.array(full) ** HASHES)


def predict(texts: list[str | None], model: LanguageFilter) -> tuple[list[str], np.ndarray]:
    """Language and corrected share of its n-grams for each text."""
    hits = np.zeros((len(texts), max(1, len(model.languages))))
    total = np.zeros(len(texts))
    for owners, pieces in text_blocks(texts, BLOCK_CHARS):
        grams, piece = letter_grams(pieces)
        doc = owners[piece]
        total += np.bincount(doc, minlength=len(texts))
        at = list(_slots(grams))
        for plane, slots in enumerate(model.slots):
            mask = slots[at[0]]
            for more in at[1:]:
                mask &= slots[more]
            for bit, _ in enumerate(model.languages[plane * 64:plane * 64 + 64]):
                found = doc[(mask >> np.uint64(bit)) & np.uint64(1) == 1]
                hits[:, plane * 64 + bit] += np.bincount(found, minlength=len(texts))
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    rates = model.false_rates
    shares = np.clip((hits / np.maximum(total, 1)[:, None] - rates) / np.maximum(1 - rates, 1e-9), 0, 1)
    best = shares.argmax(axis=1)
    score = np.where(total > 0, shares[np.arange(len(texts)), best], 0.0)
    return [model.languages[b] if n else UNKNOWN for b, n in zip(best, total)], score


def language_column(spark: SparkSession, model: LanguageFilter, text: Column) -> Column:
    """Struct ``(lang, score)`` for a text: ``und`` and 0 if it is null or has no letter.

    Ties go to the language with more training text.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        names, scores = predict(list(texts), shared.value)
        return pd.DataFrame({"lang": names, "score": scores})

    return judge(text)
