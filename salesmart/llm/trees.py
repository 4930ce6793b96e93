"""Gradient-boosted trees that score rows inside ordinary column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    left: Split | float
    right: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    features: list[str]
    weights: list[float]
    trees: list[Split | float]

    def probability(self, feature) -> Column:
        """Probability of label 1; ``feature(name)`` gives the column or field of a feature."""

        def branch(node: Split | float) -> Column:
            if not isinstance(node, Split):
                return F.lit(float(node))
            value = feature(self.features[node.feature])
            return F.when(value <= node.threshold, branch(node.left)).otherwise(branch(node.right))

        margin = reduce(Column.__add__, (w * branch(t) for w, t in zip(self.weights, self.trees, strict=True)))
        return 1 / (1 + F.exp(-2 * margin))


def _node(java_node) -> Split | float:
    if java_node.subtreeDepth() == 0:
        return java_node.prediction()
    split = java_node.split()
    return Split(split.featureIndex(), split.threshold(), _node(java_node.leftChild()), _node(java_node.rightChild()))


def fit(rows: DataFrame, features: list[str], label: str = "label", trees: int = 12, depth: int = 3) -> BoostedTrees:
    """Fit on ``rows``, whose ``label`` is 0 or 1; null features count as 0.

    With rows of one label only, or none, the score is the smoothed share of label 1.
    """
    counts = {r[0]: r[1] for r in rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if len(counts) < 2:
        ones, zeros = counts.get(1, 0) + 1, counts.get(0, 0) + 1
        return BoostedTrees(features, [1.0], [math.log(ones / zeros) / 2])
    ready = rows.filter(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("label"), *(F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features)
    )
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(ready)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(vectors)
    roots = [_node(tree._java_obj.rootNode()) for tree in model.trees]
    return BoostedTrees(features, list(model.treeWeights), roots)
