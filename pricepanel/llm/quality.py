"""An interpretable quality classifier: a sparse rule ensemble over text statistics.

Following Friedman and Popescu ("Predictive learning via rule ensembles", 2008), every path from the root of a
shallow tree to one of its nodes becomes a conjunctive rule, and a lasso-penalised logistic regression selects the
most predictive rules. The rules compile into one column expression, so scoring needs no MLlib model at run time.
"""

import functools
import math
import operator
import re
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.columns import make_batched_udf, utf8
from pricepanel.llm.labelled import (
    class_balance,
    repartition_for_training,
    training_sample,
)
from pricepanel.llm.scratch import ScratchStore

SYMBOLS = "#$%&*+<=>@[\\]^_`{|}~"
SHORT_WORD_BYTES = 3
BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class TextStatistics(NamedTuple):
    """Language-independent text features used by the rules. All but the first two are ratios."""

    words: float
    mean_word_bytes: float
    short_words: float
    distinct_words: float
    commonest_word: float
    stuttered_words: float
    repeated_word_pairs: float
    repeated_lines: float
    capitals: float
    digits: float
    symbols: float
    exclamations: float
    full_stops: float
    commas: float


STATISTICS_SCHEMA = ", ".join(f"{name} double" for name in TextStatistics._fields)


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class QualityModel:
    """A rule ensemble. The log-odds of good quality are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    rules: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as a column expression over a ``TextStatistics`` struct."""
        terms = [
            F.when(_matches_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that each row's full ``text`` is of good quality, without a shuffle.

        Null text is scored as empty text. An existing ``score`` column is replaced and all others pass through.
        Duplicate rows and rows with a null id are scored normally, and empty input produces empty output.
        """
        return docs.withColumn("score", _statistics_column()).withColumn(
            "score", self.probability(F.col("score"))
        )

    def __str__(self) -> str:
        sorted_rules = sorted(self.rules.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    trees: int = 24,
    depth: int = 3,
    lasso: float = 0.005,
) -> QualityModel:
    """Train on the texts of at most ``max_training_rows`` documents that have a ``quality`` label of 0 or 1.

    A larger ``lasso`` penalty selects fewer rules. With a single class, the model always predicts that class;
    with no labels, it always predicts 1.
    """
    scratch = ScratchStore(docs.sparkSession)
    sample = training_sample(docs, labels, "quality", max_training_rows)
    training_df = scratch.store(
        sample.select("doc_id", "label", _statistics_column().alias("statistics"))
    )
    n_rows, positive_rate = class_balance(training_df)
    if positive_rate in (None, 0.0, 1.0):
        scratch.release(training_df)
        return QualityModel(-math.inf if positive_rate == 0.0 else math.inf, {})

    features = array_to_vector(
        F.array(*(F.col("statistics")[name] for name in TextStatistics._fields))
    )
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=128, minInstancesPerNode=3, seed=0
    )
    rules = parse_tree_rules(
        forest.fit(
            repartition_for_training(training_df, n_rows).withColumn(
                "features", features
            )
        ).toDebugString
    )
    model = (
        _fit_rule_weights(rules, training_df, lasso)
        if rules
        else QualityModel(math.log(positive_rate / (1 - positive_rate)), {})
    )
    scratch.release(training_df)
    return model


def _fit_rule_weights(
    rules: list[Rule], training_df: DataFrame, lasso: float
) -> QualityModel:
    """Fit the rule weights with lasso-penalised logistic regression.

    Rows with the same label and rule matches collapse into one weighted row, so each iteration needs only one small task.
    """
    rule_matches = F.array(
        *(_matches_rule(rule, F.col("statistics")) for rule in rules)
    ).alias("met")
    pattern_counts = (
        training_df.select("label", rule_matches)
        .groupBy("label", "met")
        .count()
        .coalesce(1)
        .sortWithinPartitions("met")
    )
    regression = LogisticRegression(
        weightCol="count", elasticNetParam=1.0, regParam=lasso, maxIter=60, tol=1e-5
    )
    model = regression.fit(
        pattern_counts.withColumn(
            "features", array_to_vector(F.col("met").cast("array<double>"))
        )
    )
    weights = model.coefficients.toArray().tolist()
    return QualityModel(
        model.intercept,
        {rule: weight for rule, weight in zip(rules, weights) if weight},
    )


def parse_tree_rules(debug_string: str) -> list[Rule]:
    """Parse the distinct root-to-node rules from an MLlib tree debug string, indented by one space per level."""
    rules, path = set(), []
    for indent, feature, comparison, threshold in BRANCH_PATTERN.findall(debug_string):
        path = [step for step in path if step[0] < len(indent)]
        path.append(
            (
                len(indent),
                (TextStatistics._fields[int(feature)], comparison == ">"),
                float(threshold),
            )
        )
        # For two bounds with the same feature and direction, keep the deeper one, which is tighter.
        bounds = {key: bound for _, key, bound in path}
        rules.add(
            tuple(sorted(Condition(*key, bound) for key, bound in bounds.items()))
        )
    return sorted(rules)


def text_statistics(data: bytes) -> TextStatistics:
    words = data.lower().split()
    if not words:
        return TextStatistics(*[0.0] * len(TextStatistics._fields))
    word_counts = Counter(words)
    length_counts = Counter(map(len, words))
    lines = [line for line in data.splitlines() if line.strip()]

    def byte_fraction(chars: str) -> float:
        return 1 - len(data.translate(None, chars.encode())) / len(data)

    return TextStatistics(
        words=float(len(words)),
        mean_word_bytes=sum(length * count for length, count in length_counts.items())
        / len(words),
        short_words=sum(
            count
            for length, count in length_counts.items()
            if length <= SHORT_WORD_BYTES
        )
        / len(words),
        distinct_words=len(word_counts) / len(words),
        commonest_word=(max(word_counts.values()) - 1) / len(words),
        stuttered_words=sum(map(operator.eq, words, words[1:])) / len(words),
        repeated_word_pairs=(len(words) - 1 - len(set(zip(words, words[1:]))))
        / len(words),
        repeated_lines=1 - len(set(lines)) / len(lines),
        capitals=byte_fraction(string.ascii_uppercase),
        digits=byte_fraction(string.digits),
        symbols=byte_fraction(SYMBOLS),
        exclamations=byte_fraction("!?"),
        full_stops=data.count(b".") / len(words),
        commas=data.count(b",") / len(words),
    )


def _statistics_column() -> Column:
    return make_batched_udf(text_statistics, STATISTICS_SCHEMA)(utf8("text"))


def _matches_rule(rule: Rule, statistics: Column) -> Column:
    predicates = (
        (operator.gt if above else operator.le)(statistics[name], threshold)
        for name, above, threshold in rule
    )
    return functools.reduce(operator.and_, predicates)
