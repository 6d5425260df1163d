"""Quality scores from a sparse ensemble of rules over text statistics.

A forest of shallow trees proposes rules: every path from a root is a conjunction of
conditions on statistics. A logistic model with a lasso penalty weighs them and drops most.
The rest become one Spark column expression, so scoring runs wholly inside the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.session import ensure_checkpoint_dir

#: Most labelled documents that a fit reads; the labels are thinned evenly by a hash.
FIT_ROWS = 20_000
TREES = 20
TREE_DEPTH = 3
LASSO = 0.002
SYMBOLS = "#*$%&|<>"

_LINE = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")

Condition = tuple[int, str, float]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name, finite for null and empty texts too."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words = F.split(F.trim(text), r"[ \t-\r]+")
    lines = F.split(text, "\n")
    share = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / length
    return {
        "words": F.log1p(F.size(words).cast("double")),
        "word_length": length / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "symbols": 1 - F.length(F.translate(text, SYMBOLS, "")) / length,
        "upper": share(r"[^\p{Lu}]+"),
        "digits": share(r"[^0-9]+"),
        "marks": share(r"[^!?:;]+"),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules: the score is the logistic of the intercept and the fitting rules' weights."""

    names: list[str]
    intercept: float
    rules: list[tuple[float, tuple[Condition, ...]]]

    def score(self, values: dict[str, Column]) -> Column:
        """Chance (0 to 1) that a document with these statistics is of good quality."""
        columns = [values[name] for name in self.names]
        total = reduce(lambda a, b: a + b, [
            F.when(_holds(columns, rule), weight).otherwise(0.0) for weight, rule in self.rules
        ], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(columns: list[Column], rule: tuple[Condition, ...]) -> Column:
    return reduce(lambda a, b: a & b, [
        columns[i] <= bound if sign == "<=" else columns[i] > bound for i, sign, bound in rule])


def tree_paths(description: str) -> set[tuple[Condition, ...]]:
    """Every path from the root of each tree in a Spark tree model's description, as a rule."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := _LINE.match(line):
            indent, feature, sign, bound = found.groups()
            path = [step for step in path if step[0] < len(indent)]
            path.append((len(indent), (int(feature), sign, float(bound))))
            rules.add(tuple(condition for _, condition in path))
        elif "Tree" in line:
            path = []
    return rules


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "quality", seed: int = 7) -> RuleModel:
    """Fit the rules on the labelled documents, at most about ``FIT_ROWS`` of them.

    Ids with a null label are left out; ids labelled twice count as good if any label is.
    Without documents of both labels, the model is a constant.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    thinned = F.pmod(F.xxhash64(F.col(doc_id)), F.lit(1 << 20)) < FIT_ROWS / max(known.count(), 1) * (1 << 20)
    known = known.where(thinned).groupBy(doc_id).agg(F.max(label).cast("double").alias("label"))
    values = statistics(F.col(text))
    names = list(values)
    rows = (docs.select(doc_id, text).join(F.broadcast(known), doc_id)
            .select("label", *[c.cast("double").alias(n) for n, c in values.items()]).checkpoint())
    found = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(found) < 2:
        return RuleModel(names, 20.0 if found.get(1.0) else (-20.0 if found else 0.0), [])
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=TREE_DEPTH,
                                    featureSubsetStrategy="onethird", seed=seed).fit(vectors)
    rules = sorted(tree_paths(forest.toDebugString))
    if not rules:
        return RuleModel(names, 0.0, [])
    columns = [F.col(n) for n in names]
    applied = F.array(*[_holds(columns, rule).cast("double") for rule in rules])
    fits = rows.select("label", array_to_vector(applied).alias("features"))
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=LASSO,
                               standardization=False, maxIter=60).fit(fits)
    weights = [(float(w), rule) for w, rule in zip(lasso.coefficients.toArray(), rules) if w]
    return RuleModel(names, float(lasso.intercept), weights)


def score_documents(docs: DataFrame, model: RuleModel, text: str = "text") -> DataFrame:
    """``docs`` with a ``score`` column (replaced if there is one); null texts count as empty."""
    marked = {f"_stat_{name}": column.cast("double") for name, column in statistics(F.col(text)).items()}
    scored = docs.withColumns(marked)
    score = model.score({name: F.col(f"_stat_{name}") for name in model.names})
    return scored.withColumn("score", score).drop(*marked)
