"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on the statistics of labelled documents.  Each path
from a tree's root becomes a rule, a conjunction of comparisons.  A logistic
regression with a lasso penalty weighs the rules and drops most of them.  What
is left is compiled into one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.llm.rows import word_count
from cadastro.session import checkpoint_dir

TREES = 24
DEPTH = 3
LASSO = 0.002
SEED = 17

#: Statistics of a text: shares of its characters, or of its words or lines.
STATISTICS = [
    "words",
    "mean_word",
    "symbol_share",
    "mark_share",
    "digit_share",
    "upper_share",
    "distinct_words",
    "distinct_lines",
]


def add_statistics(docs: DataFrame, text_column: str) -> DataFrame:
    """``docs`` with a column ``_<name>`` per statistic; all are 0 for NULL and wordless texts."""
    text = F.coalesce(F.col(text_column), F.lit(""))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    def characters(kind: str) -> Column:
        return share(F.regexp_count(text, F.lit(kind)), F.length(text))

    def distinct(separator: str) -> Column:
        parts = F.split(text, separator)
        return share(F.size(F.array_distinct(parts)), F.size(parts))

    words = word_count(text)
    columns = [
        F.log1p(words.cast("double")),
        share(F.length(text), words),
        characters(r"[#*$%&|<>@{}\[\]\\^~_=+]"),
        characters("[!?]"),
        characters("[0-9]"),
        characters(r"[A-ZÀ-ÖØ-Þ]"),
        distinct(r"[\x20\n]"),
        distinct(r"[\n.]"),
    ]
    return docs.withColumns({f"_{name}": column for name, column in zip(STATISTICS, columns)})


@dataclass(frozen=True)
class Comparison:
    """``statistic <= limit``, or ``>`` where ``above``."""

    statistic: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = F.col(f"_{self.statistic}")
        return value > self.limit if self.above else value <= self.limit


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the weights of the rules that hold."""

    rules: tuple[tuple[Comparison, ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def column(self) -> Column:
        """The score, from 0 to 1, as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total = total + F.when(conjunction(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def conjunction(rule: tuple[Comparison, ...]) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule])


def _paths(node, path: tuple[Comparison, ...] = ()) -> list[tuple[Comparison, ...]]:
    """A rule for each node below the root of a fitted tree."""
    found = [path] if path else []
    if node.getClass().getSimpleName() == "InternalNode":
        name, limit = STATISTICS[node.split().featureIndex()], node.split().threshold()
        found += _paths(node.leftChild(), (*path, Comparison(name, False, limit)))
        found += _paths(node.rightChild(), (*path, Comparison(name, True, limit)))
    return found


def fit(labelled: DataFrame, label_column: str) -> RuleEnsemble:
    """Learn rules and weights from rows with statistics and a 0/1 label.

    Where only one label occurs there is nothing to tell apart: the ensemble
    has no rules and always answers near that label, or 0.5 without any rows.
    """
    rows = labelled.where(F.col(label_column).isin(0, 1)).select(
        F.col(label_column).cast("double").alias("label"), *[F.col(f"_{name}") for name in STATISTICS]
    )
    rows = rows.withColumn("features", array_to_vector(F.array(*[f"_{name}" for name in STATISTICS]))).checkpoint()
    seen = {r[0] for r in rows.select("label").distinct().collect()}
    if len(seen) < 2:
        return RuleEnsemble((), (), {0.0: -4.0, 1.0: 4.0}.get(min(seen, default=None), 0.0))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, minInstancesPerNode=5).fit(rows)
    rules = list(dict.fromkeys(path for tree in forest.trees for path in _paths(tree._java_obj.rootNode())))
    if not rules:
        rules = [(Comparison("words", True, 0.0),)]
    held = F.array(*[conjunction(rule).cast("double") for rule in rules])
    held_rules = rows.select("label", array_to_vector(held).alias("features"))
    lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, standardization=False, maxIter=60).fit(held_rules)
    chosen = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w]
    return RuleEnsemble(tuple(r for r, _ in chosen), tuple(w for _, w in chosen), float(lasso.intercept))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """``id_column``, ``held_out`` and ``score`` for every row of ``docs``.

    ``held_out`` is a condition on the id; documents that meet it are scored
    but never learned from.  Only statistics of the text enter the score.
    NULL and empty texts are scored from statistics of zero.  Labels other
    than 0 and 1, or of unknown documents, are passed over.  An empty table
    gives an empty result.  Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column))
    stats = add_statistics(rows, text_column).drop(text_column).checkpoint(eager=True)
    known = labels.select(F.col(id_column), F.col(label_column).alias("_label"))
    ensemble = fit(stats.where(~F.col("held_out")).join(known, id_column), "_label")
    return stats.select(id_column, "held_out", ensemble.column().alias("score"))
