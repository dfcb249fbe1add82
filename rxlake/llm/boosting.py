"""Gradient-boosted trees, trained with MLlib on a bounded sample and scored as plain SQL."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def to_feature_vectors(sample_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert a materialized, bounded sample to MLlib's ``label`` and ``features`` columns.

    Rows are sorted so that training is independent of partitioning.
    """
    feature_array = F.expr(
        f"array({', '.join(f'double({feature})' for feature in features)})"
    )
    sorted_df = sample_df.coalesce(1).sortWithinPartitions(*sample_df.columns)
    return sorted_df.select(
        F.col("label").cast("double"), array_to_vector(feature_array).alias("features")
    )


def logistic(log_odds: str) -> str:
    """Return SQL that converts log-odds to a probability."""
    return f"1 / (1 + exp(-({log_odds})))"


@dataclass(frozen=True)
class Split:
    """An internal tree node. Rows with ``feature <= threshold`` go to ``low``; leaves are log-odds values."""

    feature: str
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of label 1."""

    trees: tuple[Split | float, ...]

    def log_odds(self, prefix: str = "") -> str:
        """Return SQL for the predicted log-odds, prepending ``prefix`` to each feature name."""

        def to_sql(node: Split | float) -> str:
            if isinstance(node, Split):
                return f"IF({prefix}{node.feature} <= {node.threshold!r}D, {to_sql(node.low)}, {to_sql(node.high)})"
            return f"{node!r}D"

        return " + ".join(map(to_sql, self.trees)) or "0D"


def fit_trees(
    sample_df: DataFrame,
    features: Sequence[str],
    trees: int,
    depth: int,
    min_leaf: int = 5,
) -> BoostedTrees:
    """Fit gradient-boosted trees to a bounded sample with a 0/1 ``label`` and non-null features.

    An empty sample produces an empty ensemble.
    """
    if sample_df.isEmpty():
        return BoostedTrees(())
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        minInstancesPerNode=min_leaf,
        stepSize=0.3,
        maxBins=64,
        seed=0,
    )
    model = classifier.fit(to_feature_vectors(sample_df, features))
    node_matches: Iterator[re.Match] = _TREE_NODE_PATTERN.finditer(model.toDebugString)

    def parse_tree(weight: float) -> Split | float:
        """Parse the next subtree. MLlib lists nodes depth-first, and its margins are half the log-odds."""
        feature_index, threshold, prediction = next(node_matches).groups()
        if prediction:
            return 2 * weight * float(prediction)
        return Split(
            features[int(feature_index)],
            float(threshold),
            parse_tree(weight),
            parse_tree(weight),
        )

    return BoostedTrees(tuple(map(parse_tree, model.treeWeights)))
