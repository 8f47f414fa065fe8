"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

In addition to a short list of English insults, a word lexicon and a stem lexicon are learned from the labels,
so the classifier works in any language with labeled data. Training features use out-of-fold lexicons to avoid
target leakage, which would make the trees rely on the lexicons too heavily for unseen text.
"""

import functools
import math
import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.columns import make_batched_udf, unique_column_name, utf8
from pricepanel.llm.labelled import (
    class_balance,
    repartition_for_training,
    training_sample,
)
from pricepanel.llm.scratch import ScratchStore

# Common English insults.
INSULTS = frozenset(
    b"asshole bastard bitch cretin dumb dumbass fool idiot idiots imbecile jerk loser losers moron morons scumbag "
    b"stupid".split()
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros".encode().split()
)
# Maps leetspeak characters in obfuscated words back to the letters they replace.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!*", b"oieastasiu")
LEETSPEAK_PATTERN = re.compile(rb"[013457@$!*](?<=[a-z].)[013457@$!*]?(?=[a-z])")
NON_LETTERS = (string.punctuation + string.digits).encode()
LETTERS_ONLY_TABLE = bytes.maketrans(NON_LETTERS, b" " * len(NON_LETTERS))

STEM_BYTES = 6
PROXIMITY_WINDOW = 5
NUM_FOLDS = 5
CALIBRATION_FOLD = 0
MIN_TERM_WEIGHT = 0.3
# Isotonic regression maps whole intervals to one value; blending in this fraction of the raw score preserves ranking.
TIE_BREAK = 1e-3

Lexicon = dict[bytes, float]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. If it has no trees (one class or no labels), every text scores ``base_rate``."""

    base_rate: float
    lexicons: tuple[Lexicon, Lexicon] = ({}, {})
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a document's full ``text`` is toxic, without a shuffle.

        Null text is scored as an empty string. An existing ``score`` column is replaced and all others pass through.
        Duplicate rows and rows without an ID are scored like any other, and empty input produces empty output.
        """
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.base_rate))
        vector_col, raw_col, calibrated_col = (
            unique_column_name(docs, name) for name in ("vector", "raw", "calibrated")
        )
        features_udf = make_batched_udf(
            functools.partial(dense_features, lexicons=self.lexicons), "array<double>"
        )
        features_df = docs.withColumn(
            vector_col, array_to_vector(features_udf(utf8("text")))
        )
        scored_df = _with_probability(features_df, self.trees, vector_col, raw_col)
        score = F.col(raw_col)
        if self.calibration is not None:
            params = {
                self.calibration.featuresCol: raw_col,
                self.calibration.predictionCol: calibrated_col,
            }
            scored_df = self.calibration.transform(scored_df, params)
            score = (1 - TIE_BREAK) * F.col(calibrated_col) + TIE_BREAK * score
        return scored_df.withColumn("score", score).drop(
            vector_col, raw_col, calibrated_col
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    trees: int = 25,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_training_rows`` documents that have a ``toxic`` label of 0 or 1.

    One fifth is held out for calibration. If either split lacks a class, the trees are trained on the full
    sample and left uncalibrated. With one class the model always predicts that class, and with no labels, 0.
    """
    scratch = ScratchStore(docs.sparkSession)
    fold = F.pmod(F.hash("doc_id"), F.lit(NUM_FOLDS))
    sample = scratch.store(
        training_sample(docs, labels, "toxic", max_training_rows).withColumn(
            "fold", fold
        )
    )
    num_rows, base_rate = class_balance(sample)
    if base_rate in (None, 0.0, 1.0):
        scratch.release(sample)
        return ToxicityModel(base_rate or 0.0)

    *out_of_fold_lexicons, lexicons = _learn_lexicons(sample)
    features_udf = make_batched_udf(
        lambda data, fold_id: dense_features(data, out_of_fold_lexicons[fold_id]),
        "array<double>",
    )
    features_df = scratch.store(
        sample.select(
            "doc_id",
            "label",
            "fold",
            features_udf(utf8("text"), "fold").alias("values"),
        )
    )
    df = repartition_for_training(features_df, num_rows).withColumn(
        "features", array_to_vector("values")
    )
    train_df = df.filter(F.col("fold") != CALIBRATION_FOLD)
    holdout_df = df.filter(F.col("fold") == CALIBRATION_FOLD)
    can_calibrate = all(
        class_balance(split)[1] not in (None, 0.0, 1.0)
        for split in (train_df, holdout_df)
    )
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.3,
        maxBins=64,
        minInstancesPerNode=3,
        checkpointInterval=-1,
        seed=0,
    )
    model = classifier.fit(train_df if can_calibrate else df)
    calibration = None
    if can_calibrate:
        calibration = IsotonicRegression(featuresCol="raw").fit(
            _with_probability(holdout_df, model, "features", "raw")
        )
    scratch.release(sample, features_df)
    return ToxicityModel(base_rate, lexicons, model, calibration)


def dense_features(data: bytes, lexicons: tuple[Lexicon, Lexicon]) -> list[float]:
    """Return four features for each of three lexicons, three for second-person pronouns, five for style and length."""
    words, leetspeak_count = _normalize_words(data)
    unique_words = set(words)
    word_count = len(words) + 1
    byte_count = len(data) + 1
    word_lexicon, stem_lexicon = lexicons
    matches = (
        dict.fromkeys(unique_words & INSULTS, 1.0),
        {word: word_lexicon[word] for word in word_lexicon.keys() & unique_words},
        {
            word: stem_lexicon[stem]
            for word in unique_words
            if (stem := word[:STEM_BYTES]) in stem_lexicon
        },
    )
    features = []
    for weights in matches:
        total = sum(filter(None, map(weights.get, words))) if weights else 0.0
        features += [
            total / word_count,
            total,
            math.fsum(weights.values()),
            max(weights.values(), default=0.0),
        ]
    features += _second_person_features(
        words, unique_words & SECOND_PERSON, matches[0].keys() | matches[1].keys()
    )
    for chars in (string.ascii_uppercase, string.punctuation, "!?"):
        features.append(
            (len(data) - len(data.translate(None, chars.encode()))) / byte_count
        )
    return [*features, leetspeak_count / word_count, math.log(word_count)]


def _normalize_words(data: bytes) -> tuple[list[bytes], int]:
    """Return the lowercased words with leetspeak such as "id1ot" decoded, and the number of substitutions."""
    lowercased = data.decode(errors="replace").lower().encode()
    normalized, leetspeak_count = LEETSPEAK_PATTERN.subn(
        lambda match: match[0].translate(LEETSPEAK_TABLE), lowercased
    )
    return normalized.translate(LETTERS_ONLY_TABLE).split(), leetspeak_count


def _second_person_features(
    words: list[bytes], pronouns: set[bytes], toxic_words: set[bytes]
) -> list[float]:
    """Return the pronoun rate, the fraction of toxic words near a pronoun, and the proximity of the closest pair."""
    pronoun_pos = (
        [pos for pos, word in enumerate(words) if word in pronouns] if pronouns else []
    )
    rate = len(pronoun_pos) / (len(words) + 1)
    if not (pronoun_pos and toxic_words):
        return [rate, 0.0, 0.0]
    toxic_pos = np.array([pos for pos, word in enumerate(words) if word in toxic_words])
    padded_pos = np.array([-np.inf, *pronoun_pos, np.inf])
    next_idx = np.searchsorted(padded_pos, toxic_pos)
    distances = np.minimum(
        padded_pos[next_idx] - toxic_pos, toxic_pos - padded_pos[next_idx - 1]
    )
    return [
        rate,
        float(np.mean(distances <= PROXIMITY_WINDOW)),
        1 / (1 + float(distances.min())),
    ]


def _extract_terms(data: bytes) -> list[list[bytes]]:
    """Return a text's distinct words and their stems. A stem appears once per distinct word form."""
    words = set(_normalize_words(data)[0])
    return [
        list(words),
        [word[:STEM_BYTES] for word in words if len(word) >= STEM_BYTES],
    ]


def _wilson_lower_bound(toxic: Column, total: Column) -> Column:
    """Return a conservative estimate of a term's toxic rate: the lower bound of its 95% Wilson score interval."""
    z = 1.96
    margin = z * F.sqrt(F.try_divide(toxic * (total - toxic), total) + z * z / 4)
    return F.coalesce((toxic + z * z / 2 - margin) / (total + z * z), F.lit(0.0))


def _learn_lexicons(sample: DataFrame) -> list[tuple[Lexicon, Lexicon]]:
    """Return the out-of-fold word and stem lexicons for each fold, followed by the pair learned from all folds.

    Every term that reaches ``MIN_TERM_WEIGHT`` is included, so lexicon size is limited only by the sample size.
    """
    terms_udf = make_batched_udf(_extract_terms, "array<array<binary>>")
    terms_df = sample.select(
        "label", "fold", F.posexplode(terms_udf(utf8("text"))).alias("kind", "terms")
    )
    counts = (
        terms_df.select("label", "fold", "kind", F.explode("terms").alias("term"))
        .groupBy("kind", "term", "fold")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("total"))
    )
    weights = [
        _wilson_lower_bound(
            *(
                F.sum(F.when(F.col("fold") != holdout_fold, F.col(name)))
                for name in ("toxic", "total")
            )
        )
        for holdout_fold in range(NUM_FOLDS + 1)
    ]
    max_weight = F.array_max("weights")
    weights_df = (
        counts.groupBy("kind", "term")
        .agg(F.array(*weights).alias("weights"))
        .filter(max_weight >= MIN_TERM_WEIGHT)
    )
    lexicons = [({}, {}) for _ in weights]
    for kind, term, fold_weights in weights_df.collect():
        for fold_lexicons, weight in zip(lexicons, fold_weights):
            if weight >= MIN_TERM_WEIGHT:
                fold_lexicons[kind][bytes(term)] = weight
    return lexicons


def _with_probability(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    disabled_outputs = {trees.rawPredictionCol: "", trees.predictionCol: ""}
    params = disabled_outputs | {
        trees.featuresCol: features_col,
        trees.probabilityCol: output_col,
    }
    return trees.transform(df, params).withColumn(
        output_col, vector_to_array(output_col)[1]
    )
