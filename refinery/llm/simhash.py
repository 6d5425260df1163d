"""Near-duplicate documents by SimHash fingerprints, searched with pigeonring filtering.

Cut two fingerprints into segments on a ring. If they differ in at most ``max_bits`` bits,
then from some start the chains of 1, 2, 3... following segments differ in no more than
their share of the budget. The first segments of such a chain have a share under one bit,
so they are equal: they are the join key, and the longer chains prune the pairs before the
full distance is taken.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from refinery.llm.components import connected_components
from refinery.session import ensure_checkpoint_dir

BITS = 64
SEGMENTS = 16
SEED = 42
#: Fingerprints that share a key are paired up to this number; above it, they are linked
#: through common neighbours, at a cost that grows with their number, not its square.
PAIRED_KEY_ROWS = 64
_HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority of the bits of all shingles' hashes, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        part = slice(at, at + _HASHES_AT_ONCE)
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED)
                              for a, b in zip(starts[part], ends[part])), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of the text's shingles of words between ASCII white space, A-Z lower-cased."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _chain(difference: Column, segments: int, max_bits: int) -> Column:
    """Whether each chain of segments from the lowest one keeps within its share of bits."""
    width = BITS // segments
    share = [length * max_bits // segments for length in range(segments + 2)]
    holds = F.lit(True)
    for length in range(1, segments + 1):
        if length == segments or share[length + 1] > share[length]:
            mask = (1 << (length * width)) - 1
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            holds &= F.bit_count(difference.bitwiseAND(F.lit(signed))) <= share[length]
    return holds


def near_links(prints: DataFrame, max_bits: int, segments: int = SEGMENTS,
               paired: int = PAIRED_KEY_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at ``max_bits`` or fewer bits.

    ``prints`` has distinct non-null values in ``print``. Every link is a true one or joins
    two fingerprints through a common neighbour's star, so components are exact.
    """
    if not 0 <= max_bits < segments:
        raise ValueError("max_bits must be at least 0 and less than the number of segments")
    if max_bits == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    width = BITS // segments
    equal = max(k for k in range(1, segments + 1) if k * max_bits < segments)
    value = F.col("print")
    turned = F.array(*[
        F.struct(F.lit(i).alias("start"),
                 (F.shiftrightunsigned(value, i * width).bitwiseOR(F.shiftleft(value, BITS - i * width))
                  if i else value).alias("turned")) for i in range(segments)])
    keyed = (prints.select("print", F.inline(turned))
             .withColumn("key", F.col("turned").bitwiseAND(F.lit((1 << (equal * width)) - 1))))
    sizes = keyed.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, ["start", "key"]).checkpoint()
    few = shared.where(F.col("n") <= paired)
    left = few.select("start", "key", F.col("print").alias("a"), F.col("turned").alias("ta"))
    right = few.select("start", "key", F.col("print").alias("b"), F.col("turned").alias("tb"))
    pairs = (left.join(right, ["start", "key"]).where("a < b")
             .where(_chain(F.col("ta").bitwiseXOR(F.col("tb")), segments, max_bits))
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
             .select("a", "b"))
    many = shared.where(F.col("n") > paired).select("print").distinct()
    return pairs.union(neighbour_links(many, max_bits))


def neighbour_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that share a neighbour, without comparing pairs.

    Two fingerprints differ in ``d`` or fewer bits just if some value is within ``d // 2``
    bits of one and ``d - d // 2`` of the other. A value has at most as many neighbours as
    there are flips, so its group is bounded, and all of it is linked to one near member.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    if comb(BITS, far) > 3000:
        raise ValueError("max_bits over 4 needs too many neighbours")
    flips = [(0, 0)]
    for size in range(1, far + 1):
        flips += [(sum(1 << b for b in bits), size) for bits in _subsets(size)]
    signed = [(m - (1 << BITS) if m >> (BITS - 1) else m, size) for m, size in flips]
    table = F.from_json(F.lit(str([{"flip": m, "size": s} for m, s in signed]).replace("'", '"')),
                        "array<struct<flip: long, size: int>>")
    values = (prints.select("print", F.inline(table))
              .select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("value"),
                      (F.col("size") <= near).alias("near")))
    stars = (values.groupBy("value")
             .agg(F.collect_list("print").alias("members"),
                  F.min(F.when(F.col("near"), F.col("print"))).alias("b"))
             .where((F.size("members") > 1) & F.col("b").isNotNull()))
    return stars.select(F.explode("members").alias("a"), "b").where("a != b").distinct()


def _subsets(size: int) -> list[tuple[int, ...]]:
    from itertools import combinations

    return list(combinations(range(BITS), size))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Columns ``doc_id, text_hash, fingerprint (long), component_id, keeper`` per row of ``docs``.

    Fingerprints link at ``max_bits`` or fewer differing bits; ``component_id`` is the
    smallest id in the linked group. ``keeper`` marks the rows with that id and the smallest
    such fingerprint, so one document of each group (rows that repeat it share the mark).
    Null ids never name a group that has another; texts without words have fingerprint 0.
    ``text_hash`` is the text's ``xxhash64``, to find a row again where ids repeat.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                          fingerprint(F.col(text), shingle_words).alias("print")).checkpoint()
    firsts = printed.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(firsts.select("print"), max_bits)).checkpoint()
    grouped = (firsts.join(roots.withColumnRenamed("node", "print"), "print", "left")
               .withColumn("root", F.coalesce("root", "print")))
    best = (grouped.groupBy("root")
            .agg(F.min("first_id").alias("component_id"),
                 F.min_by("print", F.struct(F.col("first_id").isNull(), "first_id", "print"))
                 .alias("kept_print")))
    named = grouped.join(best, "root").select("print", "component_id", "kept_print")
    return (printed.join(named, "print")
            .select("doc_id", "text_hash", F.col("print").alias("fingerprint"), "component_id",
                    ((F.col("print") == F.col("kept_print"))
                     & F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("keeper")))
