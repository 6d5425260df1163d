"""Quality rules: fixed limits on repetition, and robust outliers per language and source.

Every text gets a few counts. Their transformed ratios form a vector; within each language
and source, a minimum-covariance-determinant estimate finds the centre and spread of the
bulk of the documents, and those too far from it by Mahalanobis distance are rejected.

The estimate is refined by concentration steps: take the share ``BULK`` of a group's rows
nearest to the current centre, and recompute mean and covariance from them. Each step is a
pair of grouped aggregations over all rows, so no group is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.session import new_run_folder

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

BULK = 0.75
STEPS = 4
#: Groups with fewer rows are judged with the rest of their language, then with all rows.
GROUP_ROWS = 200
#: Ratios that make up the vector, with the least standard deviation that counts as spread:
#: most texts have no symbols or repeats at all, which leaves the plain covariance singular.
SPREAD = {"word_length": 0.06, "symbols": 0.05, "shouting": 0.05, "repeats": 0.06, "lines": 0.06}
#: Rejected beyond this distance: a chance of about 1e-6 for a normal vector of five values.
MAX_DISTANCE = 6.0

_SPACES = b" \t\n\r\x0b\x0c"
_UPPER = bytes(range(65, 91))
_POWERS = np.array([0x9E3779B97F4A7C15 ** k % (1 << 64) for k in range(WINDOW_WORDS)], np.uint64)

COUNTS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "n_upper": "long", "n_lines": "long"}


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all 0 for null."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    chars = len(text) - sum(data.count(s) for s in _SPACES)
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    upper = len(data) - len(data.translate(None, _UPPER))
    return (len(words), chars, symbols, len(lines) - len(set(lines)), _repeated(words), upper, len(lines))


def _repeated(words: list[bytes]) -> int:
    """Words inside a window of five that occurs more than once in the text."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2 or len(set(words)) == len(words):
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(hashes[k:n + k] * _POWERS[k] for k in range(WINDOW_WORDS))
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW_WORDS, -1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def counts_column(text: Column) -> Column:
    """Struct of the counts of a whole text."""

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in COUNTS.items()))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS))

    return count(text)


def base_failed() -> Column:
    """Too few words, or too many of them inside repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def vector() -> dict[str, Column]:
    """Transformed ratios of the counts, by the names in ``SPREAD``."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"word_length": F.log(chars / words), "symbols": F.sqrt(F.col("n_symbols") / chars),
            "shouting": F.col("n_upper") / chars, "repeats": F.col("n_repeat_words") / words,
            "lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))}


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of a row from its group's ``centre`` under ``inverse``."""
    p = len(names)
    off = [F.col(n) - F.col("centre")[i] for i, n in enumerate(names)]
    return sum((off[i] * off[j] * F.col("inverse")[i * p + j] * (1 if i == j else 2)
                for i in range(p) for j in range(i, p)), F.lit(0.0))


def _estimate(sums: DataFrame, names: list[str]) -> DataFrame:
    """Centre and inverse covariance per group from its means of values and of products."""
    p = len(names)
    floor = np.diag(np.array([SPREAD[n] for n in names]) ** 2)

    @F.pandas_udf("array<double>")
    def invert(means: pd.Series, products: pd.Series) -> pd.Series:
        out = []
        for mean, product in zip(means, products):
            spread = np.array(product).reshape(p, p) - np.outer(mean, mean)
            out.append(np.linalg.inv(spread / BULK + floor).ravel())
        return pd.Series(out)

    return sums.select("group", F.col("means").alias("centre"),
                       invert("means", "products").alias("inverse"))


def _moments(rows: DataFrame, names: list[str]) -> DataFrame:
    return rows.groupBy("group").agg(
        F.array(*[F.avg(n) for n in names]).alias("means"),
        F.array(*[F.avg(F.col(a) * F.col(b)) for a in names for b in names]).alias("products"))


def _stored(groups: DataFrame) -> DataFrame:
    """The rows as a stored table: its known size lets Spark broadcast it only if it is small."""
    path = new_run_folder(groups.sparkSession, "quality-rules")
    groups.write.parquet(path)
    return groups.sparkSession.read.schema(groups.schema).parquet(path)


def reject_outliers(counted: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``counted`` (with the columns of ``COUNTS``) plus ``distance`` and ``outlier``.

    Estimates come from rows that pass the base rules. Rows in groups still too small after
    pooling are no outliers; null languages and sources are groups like any other.
    ``counted`` is read several times, so it should be a stored table.
    """
    names = list(SPREAD)
    usable = counted.where(~base_failed())
    sizes = (usable.groupBy(F.col(lang).alias("l"), F.col(source).alias("s"))
             .agg(F.count("*").alias("n")).withColumn("own", F.col("n") >= GROUP_ROWS))
    rest = (sizes.where(~F.col("own")).groupBy(F.col("l").alias("pool"))
            .agg((F.sum("n") >= GROUP_ROWS).alias("pooled")))
    group = (F.when(F.col("own"), F.to_json(F.struct("l", "s")))
             .when(F.col("pooled"), F.to_json(F.struct("l"))).otherwise("rest"))
    groups = (sizes.join(rest, F.col("l").eqNullSafe(F.col("pool")), "left")
              .select("l", "s", group.alias("group")))
    groups = _stored(groups)
    rows = (counted.join(groups, F.col(lang).eqNullSafe(F.col("l")) & F.col(source).eqNullSafe(F.col("s")), "left")
            .drop("l", "s").withColumns(vector()))
    sample = rows.where(~base_failed()).select("group", *names)
    # Start from medians and the floor of the spread: both withstand a large bad minority.
    start = sample.groupBy("group").agg(F.array(*[F.percentile_approx(n, 0.5, 1000) for n in names]).alias("centre"))
    flat = [float(x) for x in np.diag([SPREAD[n] ** -2 for n in names]).ravel()]
    estimate = _stored(start.withColumn("inverse", F.array(*map(F.lit, flat))))
    for _ in range(STEPS):
        near = sample.join(estimate, "group").withColumn("d", _distance(names))
        cuts = near.groupBy("group").agg(F.percentile_approx("d", BULK, 1000).alias("cut"))
        bulk = near.join(cuts, "group").where("d <= cut")
        estimate = _stored(_estimate(_moments(bulk, names), names))
    distance = F.sqrt(F.greatest(_distance(names), F.lit(0.0)))
    return (rows.join(estimate, "group", "left").withColumn("distance", distance)
            .withColumn("outlier", F.coalesce(F.col("distance") > MAX_DISTANCE, F.lit(False)))
            .drop("group", "centre", "inverse", *names))
