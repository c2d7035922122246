"""Quality classifier: a sparse ensemble of rules over text statistics.

A few small gradient-boosted trees are grown on labelled documents.  Every
path from a root to a node is a conjunctive rule over statistics of the text.
A logistic regression with a lasso penalty weighs the rules and drops most of
them; what is left is compiled into one Spark column expression, so scoring a
corpus is a single projection without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import freeze

#: Labelled documents used for fitting, at most; those with the lowest hash are taken.
SAMPLE = 12_000
_SPACES = r"[\x20\x09-\x0D]+"


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; all are 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    characters = F.greatest(F.char_length(text), F.lit(1))
    words = F.filter(F.split(text, _SPACES), lambda w: w != "")
    lines = F.split(text, "\n")
    count = F.greatest(F.size(words), F.lit(1))
    left = lambda unwanted: F.char_length(F.regexp_replace(text, unwanted, ""))
    return {
        "words": F.size(words).cast("double"),
        "word_length": characters / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "capitals": left(r"\P{Lu}+") / characters,
        "symbols": left(r"[^#*$%&|<>!=_~^+\\]+") / characters,
        "digits": left(r"\D+") / characters,
    }


@dataclass(frozen=True)
class Rule:
    """Conditions (statistic, above the bound or not, bound) that hold together, and their weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        met = F.lit(True)
        for name, above, bound in self.conditions:
            met = met & ((F.col(name) > bound) if above else (F.col(name) <= bound))
        return met


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[Rule, ...]
    intercept: float


def tree_paths(node, names: list[str], path: tuple = ()) -> list[tuple]:
    """Every path from the root of a fitted Spark ML tree (its JVM node) to a node below it."""
    found = [path] if path else []
    if node.subtreeDepth() > 0:
        split = node.split()
        name, bound = names[split.featureIndex()], split.threshold()
        found += tree_paths(node.leftChild(), names, (*path, (name, False, bound)))
        found += tree_paths(node.rightChild(), names, (*path, (name, True, bound)))
    return found


def fit_rules(
    docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
    sample: int = SAMPLE, trees: int = 8, depth: int = 3, penalty: float = 0.002,
) -> RuleModel:
    """Fit the ensemble on at most ``sample`` labelled documents.

    Rows of ``labels`` with a null id or label are left out; labels of ids that
    ``docs`` lacks have no effect.  With labels of one kind only, or none, the
    model has no rules and scores their share (or one half).
    """
    known = (
        labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label")).dropna()
        .orderBy(F.xxhash64(F.col("_id").cast("string")), "_label").limit(sample)
    )
    statistics = text_statistics(docs[text])
    names = list(statistics)
    found = docs.join(F.broadcast(known), docs[doc_id] == F.col("_id")).select(
        F.col("_label").alias("label"), *(c.alias(n) for n, c in statistics.items())
    )
    # All tasks search the documents; the few rows found are then put together for the many passes of the fit.
    rows = freeze(freeze(found).coalesce(4))
    shares = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    good, total = shares.get(1.0, 0), sum(shares.values())
    if good in (0, total):
        return RuleModel((), float("inf") if total and good else float("-inf") if total else 0.0)
    boosted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1, featuresCol="statistics").fit(
        VectorAssembler(inputCols=names, outputCol="statistics").transform(rows)
    )
    paths = dict.fromkeys(
        path for tree in boosted.trees for path in tree_paths(tree._call_java("rootNode"), names)
    )
    rules = [Rule(path) for path in paths]
    columns = [f"r{i}" for i in range(len(rules))]
    marked = freeze(rows.select("label", *(r.holds().cast("double").alias(c) for r, c in zip(rules, columns, strict=True))))
    weighed = LogisticRegression(
        elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100, featuresCol="rules"
    ).fit(VectorAssembler(inputCols=columns, outputCol="rules").transform(marked))
    weights = weighed.coefficients.toArray()
    return RuleModel(
        tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, weights, strict=True) if w != 0.0),
        float(weighed.intercept),
    )


def with_score(docs: DataFrame, model: RuleModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that a text is good.

    Null and empty texts get the score of their statistics, which are all 0.  A column that
    is named as the score is replaced.
    """
    statistics = text_statistics(docs[text])
    measured = docs.select(F.struct(*(docs[c] for c in docs.columns if c != score)).alias("_row"), *(
        c.alias(n) for n, c in statistics.items()
    ))
    margin = F.lit(model.intercept)
    for rule in model.rules:
        margin = margin + F.when(rule.holds(), F.lit(rule.weight)).otherwise(0.0)
    return measured.select("_row.*", (1 / (1 + F.exp(-margin))).alias(score))
