"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The labelled texts are split into folds. Training features use an out-of-fold lexicon to prevent
target leakage: otherwise the trees would rely on terms selected using that text's own label. One
fold is held out from tree training and used for calibration. Scoring is a plain scan.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, sqrt, when, xxhash64

from starmart.llm.chunks import map_texts, map_chunks
from starmart.llm.corpus import sample_labelled_documents, resolve_labels, select_texts
from starmart.llm.toxicity_features import FEATURES, Lexicon, count_terms
from starmart.session import materialize

_NUM_FOLDS = 5
_CHUNK_BYTES = 4 << 20
# Use few partitions: training data is bounded and narrow, and boosting runs a job per tree level.
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and calibrated GBT model, or just a base rate if training lacked either class."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the toxicity probability, which depends only on the text.

        Null or empty texts are scored normally, with all features set to 0.
        """
        texts = select_texts(docs)
        if self.trees is None:
            return texts.select("doc_id", lit(self.base_rate).alias("score"))
        predictions = self.trees.transform(
            _assemble_features(_extract_features(texts, self.lexicon))
        )
        return self.calibration.transform(predictions).select("doc_id", "score")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_terms: int = 50_000,
    n_trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on `labels` (`doc_id`, `toxic` 0 or 1), using at most `max_labelled` documents.

    Texts are deduplicated and labelled toxic if any duplicate is. Lexicons are selected from the
    `max_terms` terms most overrepresented in toxic documents. With single-class labels, every
    score equals that class; with no labels, every score is 0.
    """
    sample = sample_labelled_documents(
        docs, resolve_labels(labels, "toxic"), max_labelled
    )
    deduplicated = sample.groupBy("text").agg(F.max("label").alias("label"))
    fold = pmod(xxhash64("text"), _NUM_FOLDS).cast("int")
    examples = materialize(deduplicated.withColumn("fold", fold), "toxic-examples")
    fold_counts = np.zeros((_NUM_FOLDS, 2))
    for fold_id, label, count in examples.groupBy("fold", "label").count().collect():
        fold_counts[fold_id, label] = count
    class_counts = fold_counts.sum(axis=0)
    base_rate = float(class_counts[1] / max(class_counts.sum(), 1))
    if not class_counts.all():
        return ToxicityModel(base_rate)

    terms, term_counts = _count_terms(examples, base_rate, max_terms)
    term_totals = term_counts.sum(axis=1)
    fold_features = [
        _extract_features(
            examples.filter(col("fold") == k),
            Lexicon.select(
                terms, term_totals - term_counts[:, k], class_counts - fold_counts[k]
            ),
        )
        for k in range(_NUM_FOLDS)
    ]
    features = materialize(reduce(DataFrame.union, fold_features), "toxic-features")
    train_set = calibration_set = _assemble_features(features.coalesce(_TRAINING_TASKS))
    if fold_counts[0].all() and (class_counts - fold_counts[0]).all():
        train_set = train_set.filter("fold > 0")
        calibration_set = calibration_set.filter("fold = 0")

    gbt = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, maxBins=128, minInstancesPerNode=2, seed=0
    )
    gbt_model = gbt.fit(train_set)
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    calibration = isotonic.fit(gbt_model.transform(calibration_set))
    return ToxicityModel(
        base_rate,
        Lexicon.select(terms, term_totals, class_counts),
        gbt_model,
        calibration,
    )


def _extract_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    schema = ", ".join(f"{name} double" for name in FEATURES)
    return map_texts(texts, lexicon.measure, schema, _CHUNK_BYTES)


def _assemble_features(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        features
    )


def _count_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate lexicon terms and their document counts by term, fold and label."""
    stratified = examples.select("text", (col("fold") * 2 + col("label")).alias("cell"))
    partial_counts = map_chunks(
        stratified, count_terms, "term string, cell int, n long", _CHUNK_BYTES
    )
    cell, n = col("cell"), col("n")
    cell_counts = array(
        *(F.sum(when(cell == k, n).otherwise(0)) for k in range(2 * _NUM_FOLDS))
    )
    term_counts = partial_counts.groupBy("term").agg(
        cell_counts.alias("counts"),
        F.sum(cell % 2 * n).alias("toxic"),
        F.sum(n).alias("all"),
    )
    toxic_excess = (col("toxic") - base_rate * col("all")) / sqrt("all")
    candidates = term_counts.filter((col("toxic") > 1) & (toxic_excess > 0))
    top_terms = (
        candidates.orderBy(toxic_excess.desc(), "term").limit(max_terms).toArrow()
    )
    counts = top_terms["counts"].combine_chunks().flatten().to_numpy()
    return top_terms["term"].to_numpy(), counts.reshape(-1, _NUM_FOLDS, 2)
