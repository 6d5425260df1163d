"""Removes passages that repeat earlier text, byte for byte, with suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier, in a
document with a smaller id or before in the same one. To find equal strings without sorting
the whole corpus, every string is filed under the smallest hash among its short grams, its
anchor; equal strings have equal anchors. Neighbouring strings mostly share one, so a text
becomes few runs, and only runs whose anchor occurs elsewhere are cut out and compared.

A run that repeats an earlier run as a whole is known by a 128-bit hash of its bytes. The first runs
of different content under one anchor meet in one group. Their suffixes are sorted in two
stages: those smaller than their successors are sorted directly, the rest are induced from
them bucket by bucket, and neighbours with a common prefix of ``LENGTH`` bytes are equal
strings. A very frequent anchor is spread over many groups; the first of each string in such
a group is compared again across the groups, by its digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.text import text_slices

LENGTH = 100
#: Bytes of an anchor's gram (a power of two), and so the anchors to choose from in a string.
GRAM = 32
CHOICES = LENGTH - GRAM + 1
PIECE_BYTES = 1 << 19
#: Characters of text whose runs are held at once.
SLICE_CHARS = 1 << 22
#: An anchor met more often than this in one slice of documents is spread over more groups.
FREQUENT = 64
#: Bytes of runs that are compared at once; larger groups are compared in parts.
GROUP_BYTES = 1 << 20

_PLACE_BITS = np.uint64(20)
#: A run's start and its number of starts (at most ``CHOICES``) in one number.
_PLACE = 128
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                   0x27D4EB2F165667C5, 0x94D049BB133111EB)]
_RUN = "anchor long, content long, more_content long, id long, twin long, place long, spread int"


def _digest(data: bytes) -> bytes:
    """128 bits that stand for the bytes themselves."""
    return blake2b(data, digest_size=16).digest()


def anchor_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text's strings as runs: anchor, hash of the run in two halves, first start, number of starts."""
    parts = []
    for at in range(0, max(len(data) - LENGTH + 1, 0), PIECE_BYTES):
        piece = np.frombuffer(data, np.uint8, min(PIECE_BYTES + LENGTH - 1, len(data) - at), at)
        grams = piece.astype(np.uint64) + np.uint64(1)
        for k, factor in enumerate(_FACTORS):
            grams = grams[:-(1 << k)] * factor + grams[1 << k:]
        grams ^= grams >> np.uint64(29)
        grams *= _FACTORS[0]
        grams ^= grams >> np.uint64(32)
        # The place in the low bits finds the leftmost smallest gram of every string.
        keys = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= CHOICES:
            keys = np.minimum(keys[:-width], keys[width:])
            width *= 2
        if width < CHOICES:
            keys = np.minimum(keys[:width - CHOICES], keys[CHOICES - width:])
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        places = (keys[starts] & np.uint64((1 << 20) - 1)).astype(np.int64)
        n = np.diff(np.append(starts, len(keys)))
        starts += at
        content = b"".join(_digest(data[a:a + k + LENGTH - 1]) for a, k in zip(starts.tolist(), n.tolist()))
        parts.append((grams[places].view(np.int64), np.frombuffer(content, np.int64).reshape(-1, 2), starts, n))
    if not parts:
        return np.zeros(0, np.int64), np.zeros((0, 2), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*parts))


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order of at least their first ``LENGTH`` bytes, in two stages.

    ``text`` holds bytes above 0, with a 0 after each string.
    """
    n = len(text)
    padded = np.append(text, np.zeros(LENGTH, np.uint8))
    after = padded[1:n + 1]
    # A suffix compares with its successor as the next two unequal neighbours do.
    differs = np.where(text != after, np.arange(n), n)
    turn = np.minimum.accumulate(differs[::-1])[::-1]
    smaller = (turn == n) | (text[np.minimum(turn, n - 1)] < after[np.minimum(turn, n - 1)])
    direct = np.flatnonzero(smaller)
    strings = np.lib.stride_tricks.as_strided(padded, (n, LENGTH), (1, 1))[direct]
    direct = direct[np.argsort(np.ascontiguousarray(strings).view(f"S{LENGTH}").ravel(), kind="stable")]
    larger = np.flatnonzero(~smaller)
    # Larger suffixes by first byte, and by how many equal bytes come before the turn.
    larger = larger[np.lexsort((turn[larger] - larger, text[larger]))]
    direct_ends = np.searchsorted(text[direct], np.arange(257))
    larger_ends = np.searchsorted(text[larger], np.arange(257))
    rank, order, placed = np.zeros(n + 1, np.int64), [], 0
    for byte in range(256):
        bucket = larger[larger_ends[byte]:larger_ends[byte + 1]]
        waves = np.flatnonzero(np.diff(turn[bucket] - bucket)) + 1 if len(bucket) else []
        found = [wave for wave in np.split(bucket, waves) if len(wave)]
        for wave in [*found, None]:
            if wave is None:
                wave = direct[direct_ends[byte]:direct_ends[byte + 1]]
            else:
                wave = wave[np.argsort(rank[wave + 1], kind="stable")]
            rank[wave] = np.arange(placed, placed + len(wave))
            placed += len(wave)
            order.append(wave)
    return np.concatenate(order)


def equal_strings(slices: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``LENGTH`` bytes in the slices: slice, offset, and class of equal strings."""
    text = np.frombuffer(b"\xff".join(slices) + b"\xff", np.uint8) + np.uint8(1)
    sizes = np.array([len(s) + 1 for s in slices])
    owner = np.repeat(np.arange(len(slices)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = suffix_order(text)
    order = order[offset[order] + LENGTH < sizes[owner[order]]]
    strings = np.lib.stride_tricks.as_strided(text, (len(text) - LENGTH + 1, LENGTH), (1, 1))
    common = np.ones(max(len(order) - 1, 0), bool)
    for at in range(0, len(common), 1 << 16):
        part = slice(at, at + (1 << 16))
        common[part] = (strings[order[:-1][part]] == strings[order[1:][part]]).all(axis=1)
    return owner[order], offset[order], np.cumsum(np.append(0, ~common))


def _repeats(group: pd.DataFrame, spread: bool) -> Iterator[tuple]:
    """Repeated starts among runs with the same anchors, and first strings if ``spread``.

    Rows are ``(id, twin, start, n, digest)``; a null digest marks starts known to repeat. A
    run without its slice is known to repeat as a whole.
    """
    known = group["slice"].isna()
    yield from group.loc[known, ["id", "twin", "start", "n"]].assign(digest=None).itertuples(index=False, name=None)
    rows = group[~known].sort_values(["id", "twin", "start"]).drop_duplicates(["id", "twin", "start"])
    if not spread:
        rows = rows[rows.duplicated("anchor", keep=False)]
    if rows.empty:
        return
    owner, offset, same = equal_strings(list(rows["slice"]))
    age = owner * (LENGTH + 1) + offset
    starts = np.flatnonzero(np.append(True, same[1:] != same[:-1]))
    oldest = np.minimum.reduceat(age, starts)[same]
    ids, twins, begins, slices = (rows[c].tolist() for c in ("id", "twin", "start", "slice"))
    repeated = np.sort(age[age != oldest])
    cuts = np.flatnonzero(np.diff(repeated) != 1) + 1
    for run in np.split(repeated, cuts) if len(repeated) else ():
        i, k = divmod(int(run[0]), LENGTH + 1)
        yield ids[i], twins[i], begins[i] + k, len(run), None
    for value in np.unique(oldest).tolist() if spread else ():
        i, k = divmod(value, LENGTH + 1)
        yield ids[i], twins[i], begins[i] + k, 1, _digest(slices[i][k:k + LENGTH])


def repeated_starts(docs: DataFrame, text: str) -> DataFrame:
    """Per document (``_id, _twin``), its ``_repeats``: first start and number of repeated strings.

    ``docs`` has the columns ``_id, _twin`` and the text. Documents without repeats have no row.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in text_slices(batch["text"], SLICE_CHARS):
                docs = batch.loc[texts.index]
                found = [anchor_runs((t or "").encode("utf-8", "replace")) for t in texts]
                sizes = [len(f[0]) for f in found]
                anchor, content, start, n = (np.concatenate(column) for column in zip(*found))
                # One number for start and length takes less room in the exchange.
                out = pd.DataFrame({"anchor": anchor, "content": content[:, 0], "more_content": content[:, 1],
                                    "id": np.repeat(docs["id"].to_numpy(), sizes),
                                    "twin": np.repeat(docs["twin"].to_numpy(), sizes),
                                    "place": start * _PLACE + n, "spread": 0})
                _, which, times = np.unique(anchor, return_inverse=True, return_counts=True)
                often = np.flatnonzero(times[which] > FREQUENT)
                if len(often):
                    many = out.iloc[often]
                    nth = many.groupby("anchor").cumcount() // FREQUENT
                    salt = (nth + (many["id"].iloc[0] * 40503 + start[often[0]])) % (1 << 30) + 1
                    out.loc[many.index, "spread"] = np.where(many.duplicated("anchor"), salt, -1)
                yield out

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["anchor", "id", "twin", "start", "n", "spread", "slice"]
        for batch in batches:
            rows, size = [], 0
            for key, twin, text, wanted in zip(batch["_id"], batch["_twin"], batch["_text"], batch["_runs"]):
                data = text.encode("utf-8", "replace")
                begin = end = 0
                for r in sorted(wanted, key=itemgetter("place")):
                    start, n = divmod(r["place"], _PLACE)
                    if r["first"]:
                        rows.append((r["anchor"], key, twin, start, n, r["spread"], data[start:start + n + LENGTH - 1]))
                    elif start == end:
                        end = start + n
                    else:
                        if end > begin:
                            rows.append((key ^ begin, key, twin, begin, end - begin, 0, None))
                        begin, end = start, start + n
                if end > begin:
                    rows.append((key ^ begin, key, twin, begin, end - begin, 0, None))
                size += len(data)
                if size > SLICE_CHARS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["id", "twin", "start", "n", "digest"]

        def result(rows: pd.DataFrame, spread: bool) -> pd.DataFrame:
            return pd.DataFrame(list(_repeats(rows, spread)), columns=columns)

        kept, parted = None, None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            kept = rows
            if rows["slice"].str.len().sum() < GROUP_BYTES:
                continue
            # The last group may go on in the next batch; one of full size is compared in parts.
            last = (rows["anchor"].iloc[-1], rows["salt"].iloc[-1])
            open_group = (rows["anchor"] == last[0]) & (rows["salt"] == last[1])
            for part in _by_spread(rows[~open_group], parted):
                yield result(*part)
            kept = rows[open_group]
            if kept["slice"].str.len().sum() >= GROUP_BYTES:
                yield result(kept, True)
                kept, parted = None, last
        if kept is not None:
            for part in _by_spread(kept, parted):
                yield result(*part)

    salt = F.greatest("spread", F.lit(0)).alias("salt")
    group = ["anchor", "salt"]
    copies = Window.partitionBy(*group, "content", "more_content")
    first = F.rank().over(copies.orderBy("id", "twin", "place")) == 1
    firsts = F.sum(F.col("first").cast("int")).over(Window.partitionBy(*group))
    # One batch may spread an anchor that another does not: what stays together must be
    # compared with the other groups too, whichever of its runs are known repeats.
    shares = F.max(F.col("spread") != 0).over(Window.partitionBy(*group))
    marked = F.when(F.col("shares") & (F.col("spread") == 0), -1).otherwise(F.col("spread"))
    # Known repeats need no anchor; without one they take less room and join into long runs.
    run = F.struct("first", F.when(F.col("first"), F.col("anchor")).otherwise(0).alias("anchor"), "place", "spread")
    shared = (docs.select(F.col("_id").alias("id"), F.col("_twin").alias("twin"), F.col(text).alias("text"))
              .mapInPandas(runs, _RUN).select("*", salt).repartition(*group)
              .withColumn("first", first).withColumn("firsts", firsts)
              .withColumn("shares", shares).withColumn("spread", marked)
              .where("not first or firsts > 1 or spread != 0")
              .groupBy(F.col("id").alias("_id"), F.col("twin").alias("_twin")).agg(F.collect_set(run).alias("_runs")))
    # All columns go along, so that this join and the caller's share one exchange of the texts.
    slices = (docs.join(shared, ["_id", "_twin"]).withColumnRenamed(text, "_text")
              .mapInPandas(cut_out, "anchor long, id long, twin long, start int, n int, spread int, slice binary")
              .select("*", salt).repartition(*group).sortWithinPartitions(*group, "id", "twin", "start"))
    found = slices.mapInPandas(compare, "id long, twin long, start int, n int, digest binary")
    # Known repeats get a key of their own, so that all rows take one way, computed once.
    key = F.coalesce("digest", F.to_binary(F.concat_ws(",", "id", "twin", "start"), F.lit("utf-8")))
    place = F.rank().over(Window.partitionBy(key).orderBy("id", "twin", "start"))
    return (found.withColumn("place", place).where("digest is null or place > 1")
            .groupBy(F.col("id").alias("_id"), F.col("twin").alias("_twin"))
            .agg(F.collect_list(F.struct("start", "n")).alias("_repeats")))


def _by_spread(rows: pd.DataFrame, parted: tuple | None) -> Iterator[tuple[pd.DataFrame, bool]]:
    """Rows of groups that other groups or parts share anchors with, and the other rows."""
    if rows.empty:
        return
    touched = rows["spread"].ne(0).groupby([rows["anchor"], rows["salt"]]).transform("any")
    if parted:
        touched |= (rows["anchor"] == parted[0]) & (rows["salt"] == parted[1])
    for spread in (True, False):
        if (touched == spread).any():
            yield rows[touched == spread], spread


def removed_spans(starts: list | None) -> list[tuple[int, int]]:
    """Maximal spans of bytes covered by strings given as runs of ``(start, n)``."""
    spans: list[tuple[int, int]] = []
    for begin, end in sorted((r["start"], r["start"] + r["n"] - 1 + LENGTH) for r in starts) if starts is not None else ():
        if spans and begin <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((begin, end))
    return spans


def _kept(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def with_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "repeats") -> DataFrame:
    """``docs`` with a column ``into`` for ``kept_text`` and ``kept_digest``; it replaces one of that name.

    Documents are ordered by id, null ids last; rows that repeat an id with another text
    follow one another by a hash of the text, and rows that repeat both are one document.
    Null and empty texts have no repeats.
    """
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    unique = docs.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").isEmpty()
    named = docs.withColumns({"_id": key, "_twin": F.lit(0).cast("long") if unique else F.xxhash64(text)})
    return (named.join(repeated_starts(named, text), ["_id", "_twin"], "left")
            .withColumn(into, F.col("_repeats")).drop("_id", "_twin", "_repeats"))


def kept_text(text: Column, repeats: Column) -> Column:
    """The text without its repeated bytes; a character that loses some of its bytes goes."""

    @F.pandas_udf("string")
    def keep(texts: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else _kept(t.encode("utf-8", "replace"), removed_spans(s))
                          .decode("utf-8", "ignore") for t, s in zip(texts, starts)], dtype=object)

    return keep(text, repeats)


def kept_digest(text: Column, repeats: Column) -> Column:
    """Struct of ``n_bytes, n_removed, n_spans, kept_sha256`` (of the remaining bytes)."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for value, own in zip(texts, starts):
            data, spans = (value or "").encode("utf-8", "replace"), removed_spans(own)
            rows.append((len(data), sum(b - a for a, b in spans), len(spans), sha256(_kept(data, spans)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return digest(text, repeats)
