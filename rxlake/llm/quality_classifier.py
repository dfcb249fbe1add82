"""Document quality scoring with a sparse ensemble of interpretable rules (RuleFit, Friedman and Popescu, 2008).

Candidate rules are extracted from boosted trees trained on text statistics: each path from a root is a conjunction.
Lasso logistic regression selects a sparse subset. Scoring is a single column expression and needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.boosting import Split, to_feature_vectors, fit_trees, logistic
from rxlake.llm.expressions import (
    count_characters,
    let,
    sql_literal,
    share,
    struct,
    words,
)
from rxlake.llm.sampling import sample_labelled_documents
from rxlake.storage.scratch import materialize

# ``marks`` is the text with lowercase letters and spaces removed, so character counts scan a much shorter string.
_TEXT_BINDINGS = {
    "body": "coalesce(text, '')",
    "characters": "length(body)",
    "words": words("body"),
    "lines": r"filter(split(body, '\n'), line -> line <> '')",
    "marks": f"regexp_replace(body, {sql_literal(r'[a-z \p{Ll}]+')}, '')",
}
STATISTICS = {
    "word_count": "size(words)",
    "word_length": share("characters", "size(words)"),
    "distinct_word_share": share("size(array_distinct(words))", "size(words)"),
    "words_per_line": share("size(words)", "size(lines)"),
    "distinct_line_share": share("size(array_distinct(lines))", "size(lines)"),
    "capital_share": share(count_characters("marks", r"\p{Lu}"), "characters"),
    "digit_share": share(count_characters("marks", r"\p{N}"), "characters"),
    "symbol_share": share(
        count_characters("marks", r"#*$%&|<>@^~=_{}\\"), "characters"
    ),
    "stops_per_word": share(count_characters("marks", ".?"), "size(words)"),
    "commas_per_word": share(count_characters("marks", ",;:"), "size(words)"),
    "exclamations_per_word": share(count_characters("marks", "!"), "size(words)"),
}
_STATISTICS_SQL = let(_TEXT_BINDINGS, struct(STATISTICS))


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, operator, threshold) bounds, where the operator is ``<=`` or ``>``."""

    bounds: tuple[tuple[str, str, float], ...]

    def sql(self, prefix: str = "") -> str:
        """Return the rule as a SQL predicate, prepending ``prefix`` to each statistic name."""
        return " AND ".join(
            f"{prefix}{name} {op} {threshold!r}D" for name, op, threshold in self.bounds
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A linear model of the log-odds of good quality: the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, prefix: str = "") -> str:
        """Return SQL for the probability of good quality."""
        terms = [
            f"IF({rule.sql(prefix)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return logistic(" + ".join([f"{self.intercept!r}D", *terms]))


def extract_tree_rules(
    node: Split | float, path: dict[tuple[str, str], float] | None = None
) -> Iterator[Rule]:
    """Yield a rule for the path to each descendant of ``node``. A deeper bound on a statistic replaces a looser one."""
    if isinstance(node, Split):
        for op, child in (("<=", node.low), (">", node.high)):
            bounds = {**(path or {}), (node.feature, op): node.threshold}
            yield Rule(
                tuple(
                    sorted((*bound, threshold) for bound, threshold in bounds.items())
                )
            )
            yield from extract_tree_rules(child, bounds)


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    trees: int = 12,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Train a rule ensemble to predict ``labels.quality`` from at most ``max_documents`` labelled documents.

    A higher lasso ``penalty`` selects fewer rules. Null labels and labels with no matching document are
    ignored. If either class is missing, the model has no rules and predicts the smoothed positive rate.
    """
    features = sample_labelled_documents(docs, labels, max_documents).selectExpr(
        "label", f"inline(array({_STATISTICS_SQL}))"
    )
    sample = materialize(features)
    n_positive, n_negative = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    forest = (
        fit_trees(sample, list(STATISTICS), trees, depth=3, min_leaf=3).trees
        if n_positive and n_negative
        else ()
    )
    rules = list(
        dict.fromkeys(rule for tree in forest for rule in extract_tree_rules(tree))
    )
    if not rules:
        return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
    lasso = LogisticRegression(
        elasticNetParam=1.0,
        regParam=penalty,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    lasso_model = lasso.fit(to_feature_vectors(sample, [rule.sql() for rule in rules]))
    weights = zip(rules, lasso_model.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def with_quality_score(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` from 0 to 1, computed solely from the full ``text``. Null is treated as an empty string."""
    return docs.withColumn(
        "score",
        F.expr(let({"statistics": _STATISTICS_SQL}, model.score("statistics."))),
    )
