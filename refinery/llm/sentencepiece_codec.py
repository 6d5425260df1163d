"""SentencePiece encoding and decoding, with giant texts encoded in parallel chunks.

A segmentation into pieces is the model's own just if every two neighbours are what the
model makes of their joined text. So the encoding is the best path through a lattice whose
steps weigh 0 where two pieces may be neighbours and minus infinity elsewhere.

A giant text is cut into chunks, which tasks handle apart. The state at a cut is the piece
that lies across it. Each chunk yields its max-plus transfer matrix: which piece may leave
it for every piece that may enter it. Multiplying the matrices gives the true state at every
cut, and each chunk is then traced back alone. Words are independent of one another, so the
lattice is only searched in the words that a cut divides, and the library encodes the words
between them. A text of one chunk has no cuts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from refinery.session import ensure_checkpoint_dir

MARK = "▁"
#: Texts of more characters are encoded in chunks of this size.
CHUNK_CHARS = 1 << 15
ROWS_AT_ONCE = 500

#: A state at a cut: characters of the piece before it and after it.
State = tuple[int, int]
START: State = (0, 0)


class Codec:
    """One model's pieces, from the bytes of its file (BPE, spaces kept as they are)."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        size = range(self.model.vocab_size())
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in size]
        self.scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in size if not special[i]}
        self.longest = max(map(len, self.scores))
        self.surfaces = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                         else b"" if special[i] else self.model.id_to_piece(i).replace(MARK, " ").encode()
                         for i in size]
        self.follows = lru_cache(1 << 15)(self._follows)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scored neighbours merge first, from the left."""
        parts = list(text)
        while True:
            scored = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in self.scores]
            if not scored:
                return parts
            i = min(scored)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _follows(self, before: str, piece: str) -> bool:
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def piece_bytes(self, piece: str) -> bytes:
        """The piece's number, or those of its UTF-8 bytes if it is an unknown character."""
        if piece in self.scores:
            return np.array([self.model.piece_to_id(piece)], "<i4").tobytes()
        return np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()], "<i4").tobytes()

    def encode_words(self, marked: str) -> bytes:
        """Numbers (4 bytes each) of a text of whole words, each with its marks in front."""
        # The model puts one mark before its input; a lone mark would be an empty input.
        if marked == MARK:
            return self.piece_bytes(MARK)
        return np.array(self.model.encode(marked[1:]), "<i4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Numbers of a whole text; none for null or empty."""
        return np.frombuffer(self.encode_words(marked(text)) if text else b"", "<i4")

    def decode(self, numbers: np.ndarray | None) -> str:
        """The text of numbers; the space that encoding put in front goes."""
        if numbers is None:
            return ""
        return b"".join(map(self.surfaces.__getitem__, numbers.tolist()))[1:].decode("utf-8", "replace")

    def _paths(self, text: str, begin: int, before: str) -> dict[int, str]:
        """Last piece of the path from ``begin`` (after the piece ``before``) to each place it reaches."""
        last = {begin: before}
        for end in range(begin + 1, len(text) + 1):
            for start in range(max(begin, end - self.longest), end):
                piece = text[start:end]
                if start in last and (end - start == 1 or piece in self.scores) and self.follows(last[start], piece):
                    last[end] = piece
                    break
        return last

    def _entries(self, left: str, right: str) -> list[State]:
        """Pieces that may lie across, or end at, the cut between two texts."""
        if not left:
            return [START]
        return [(i, j) for i in range(1, min(self.longest, len(left)) + 1)
                for j in range(min(self.longest - i, len(right)) + 1)
                if i + j == 1 or left[-i:] + right[:j] in self.scores]

    def _spans(self, left: str, body: str) -> tuple[int | None, int | None]:
        """First and last start of a word in the body."""
        seen = left[-1:] + body
        first = re.search(f"[^{MARK}]{MARK}", seen)
        if not first:
            return (None, None) if left else (0, 0)
        final = len(seen.rstrip(MARK)) if seen.endswith(MARK) else seen.rindex(MARK)
        final = len(seen[:final].rstrip(MARK))
        return (first.start() + 1 - len(left[-1:]) if left else 0), final - len(left[-1:])

    def _exits(self, last: dict[int, str], size: int, end: bool) -> dict[State, int]:
        """States at the body's end that the paths reach, with the place where they do."""
        return {(len(piece) - (at - size), at - size): at for at, piece in last.items()
                if at >= size and (at == size or not end) and at - len(piece) < size and piece}

    def transfer(self, left: str, body: str, right: str) -> list[tuple[State, State]]:
        """The finite entries of the chunk's matrix: pairs of an entry and an exit state."""
        text, (first, final) = body + right, self._spans(left, body)
        shared = self._exits(self._paths(text, final, ""), len(body), not right) if final is not None else None
        pairs = []
        for i, j in self._entries(left, text):
            before = left[len(left) - i:] + text[:j] if i else ""
            if first is None:
                exits = self._exits(self._paths(text, j, before), len(body), not right)
                pairs += [((i, j), out) for out in exits]
            elif not left or (j <= first and first in self._paths(text[:first], j, before)):
                pairs += [((i, j), out) for out in shared]
        return pairs

    def trace(self, left: str, body: str, right: str, entry: State, leave: State) -> bytes:
        """Numbers of the pieces that start in the body, between the given states."""
        text, (first, final) = body + right, self._spans(left, body)
        i, j = entry
        before = left[len(left) - i:] + text[:j] if i else ""
        end = len(body) + leave[1]
        if first is None:
            return self._back(self._paths(text[:end], j, before), j, end)
        head = self._back(self._paths(text[:first], j, before), j, first) if left else b""
        return (head + self.encode_words(text[first:final])
                + self._back(self._paths(text[:end], final, ""), final, end))

    def _back(self, last: dict[int, str], begin: int, end: int) -> bytes:
        pieces = []
        while end > begin:
            pieces.append(self.piece_bytes(last[end]))
            end -= len(last[end])
        return b"".join(reversed(pieces))


def marked(text: str) -> str:
    """The text as the model sees it: marks for spaces, and one in front."""
    return MARK + text.replace(" ", MARK)


@lru_cache(maxsize=2)
def load_codec(content: bytes) -> Codec:
    """The codec of a model file's bytes, made once in each worker."""
    return Codec(content)


def cut_chunks(text: str, size: int, reach: int) -> Iterator[tuple[int, str, str, str]]:
    """Chunks of a marked text: number, characters before, body, characters after."""
    for part, at in enumerate(range(0, len(text), size)):
        yield part, text[max(0, at - reach):at], text[at:at + size], text[at + size:at + size + reach]


def true_states(matrices: list[list[tuple[State, State]]]) -> list[tuple[State, State]]:
    """Entry and exit of every chunk on the one path from the text's start to its end."""
    reached: list[dict[State, State]] = []
    open_states = {START}
    for matrix in matrices:
        came = {leave: entry for entry, leave in matrix if entry in open_states}
        reached.append(came)
        open_states = set(came)
    state, path = next(s for s in open_states if s[1] == 0), []
    for came in reversed(reached):
        path.append((came[state], state))
        state = came[state]
    return path[::-1]


def encode_documents(docs: DataFrame, model: bytes, text: str = "text", to: str = "piece_ids",
                     decoded: str | None = None, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with the piece numbers of each text, equal to the model's own encoding.

    Null and empty texts have an empty array. ``decoded`` names a further column for the text
    that the numbers decode to, a round trip. Columns with these names are replaced. Giant
    texts that repeat are encoded once.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(model)
    docs = docs.drop(to, *[decoded] * bool(decoded))
    schema = StructType([*docs.schema.fields, StructField(to, ArrayType(IntegerType()))])
    if decoded:
        schema = schema.add(decoded, StringType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(content.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids = [codec.encode(t) for t in rows.column(text).to_pylist()]
                columns = [*rows.columns, pa.array(ids, pa.list_(pa.int32()))]
                if decoded:
                    columns.append(pa.array([codec.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    giant = F.coalesce(F.length(text) > chunk_chars, F.lit(False))
    short = docs.where(~giant).mapInArrow(encode, schema)
    long = docs.where(giant).withColumn("_text_key", F.sha2(text, 256))
    ids = _encode_giants(long.select("_text_key", F.col(text).alias("text")), content, chunk_chars)
    joined = long.join(ids.withColumnRenamed("ids", to), "_text_key")
    if decoded:
        joined = joined.withColumn(decoded, decode_column(spark, F.col(to), model))
    return short.union(joined.select(*[F.col(f"`{c}`") for c in short.columns]))


def _encode_giants(texts: DataFrame, content, chunk_chars: int) -> DataFrame:
    ensure_checkpoint_dir(texts.sparkSession)
    pair = "array<struct<entry_before: int, entry_after: int, exit_before: int, exit_after: int>>"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = load_codec(content.value).longest
        for batch in batches:
            for key, value in zip(batch["_text_key"], batch["text"]):
                for chunk in cut_chunks(marked(value), chunk_chars, reach):
                    yield pd.DataFrame([(key, *chunk)], columns=["key", "part", "before", "body", "after"])

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = load_codec(content.value)
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "part": batch["part"], "matrix": [
                [(*a, *b) for a, b in codec.transfer(*row)]
                for row in zip(batch["before"], batch["body"], batch["after"])]})

    def resolve(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        path = true_states([[((m["entry_before"], m["entry_after"]), (m["exit_before"], m["exit_after"]))
                             for m in matrix] for matrix in group["matrix"]])
        return pd.DataFrame([(key, part, [*a, *b]) for key, part, (a, b) in
                             zip(group["key"], group["part"], path)], columns=["key", "part", "states"])

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = load_codec(content.value)
        for batch in batches:
            ids = [np.frombuffer(codec.trace(*row[:3], tuple(row[3][:2]), tuple(row[3][2:])), "<i4")
                   for row in zip(batch["before"], batch["body"], batch["after"], batch["states"])]
            yield pd.DataFrame({"key": batch["key"], "part": batch["part"], "ids": ids})

    chunks = (texts.dropDuplicates(["_text_key"])
              .mapInPandas(cut, "key string, part int, before string, body string, after string")
              .repartition("key", "part").checkpoint())
    states = (chunks.mapInPandas(matrices, f"key string, part int, matrix {pair}")
              .groupBy("key").applyInPandas(resolve, "key string, part int, states array<int>"))
    traced = chunks.join(states, ["key", "part"]).mapInPandas(trace, "key string, part int, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("part", "ids")))
    return (traced.groupBy("key").agg(ordered.alias("parts"))
            .select(F.col("key").alias("_text_key"), F.flatten("parts.ids").alias("ids")))


def decode_column(spark: SparkSession, ids: Column, model: bytes) -> Column:
    """Text of an array of piece numbers; empty for null or no numbers.

    It equals the encoded text, but that a literal mark sign comes back as a space.
    """
    content = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        codec = load_codec(content.value)
        return pd.Series([codec.decode(a) for a in arrays], dtype=object)

    return decode(ids)
