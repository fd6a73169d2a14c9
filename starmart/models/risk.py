"""Early-warning model for the probability that an insurer's loss ratio is critical next quarter."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, lead, lit, when

from starmart.functions.dates import quarter_index
from starmart.functions.measures import CRITICAL_RATIO, statement_totals
from starmart.functions.ratios import clip, percent, percent_above
from starmart.plans.finance import aggregate_ledger_by_insurer
from starmart.session import materialize, run_concurrently
from starmart.star import Star

log = logging.getLogger(__name__)

# A nearly empty statement can have an arbitrary ratio; values outside this range add no signal.
_LOSS_RATIO_RANGE = (0, 200)

# Fallback when no model can be trained: log-odds rise by 1 per this many points of loss ratio.
_UNTRAINED_SCALE = 10


@dataclass(frozen=True)
class RiskForecast:
    """Risk scores for the held-out quarter, with ROC AUC metrics if both classes are present.

    `baseline_auc` is the AUC of ranking by the previous loss ratio alone.
    """

    scores: DataFrame
    auc: float | None
    baseline_auc: float | None


def critical_ratio_risk(star: Star) -> DataFrame:
    """Predict each insurer's latest-quarter risk of a critical loss ratio from earlier quarters."""
    return forecast_critical_ratios(star).scores


def forecast_critical_ratios(star: Star) -> RiskForecast:
    """Train on the earlier quarters, then score and evaluate the latest one."""
    examples_df = _build_labeled_examples(star)
    held_out = col("held_out")
    label = col("label")
    can_train, can_evaluate = examples_df.agg(
        *(
            F.min(when(split, label)) < F.max(when(split, label))
            for split in (~held_out, held_out)
        )
    ).first()

    if can_train:
        log_odds = _fit_log_odds(examples_df.filter(~held_out))
    else:
        log_odds = (col("previous_ratio") - CRITICAL_RATIO) / _UNTRAINED_SCALE
    scored_df = examples_df.filter(held_out).withColumn(
        "risk", 1 / (1 + exp(-log_odds))
    )

    auc = baseline_auc = None
    if can_evaluate:
        auc_jobs = (
            partial(_compute_auc, scored_df, score)
            for score in ("risk", "previous_ratio")
        )
        auc, baseline_auc = run_concurrently(examples_df.sparkSession, *auc_jobs)
    log.info(
        "held-out area under the ROC curve: %s (previous ratio alone: %s)",
        auc,
        baseline_auc,
    )
    was_critical = label.cast("boolean").alias("was_critical")
    risk_df = scored_df.select("registro_ans", "previous_ratio", was_critical, "risk")
    return RiskForecast(risk_df, auc, baseline_auc)


def _compute_auc(scored: DataFrame, score: str) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol=score).evaluate(scored)


def _fit_log_odds(examples_df: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds as a column expression over `features`."""
    features = col("features")
    train_df = examples_df.select("label", array_to_vector(features).alias("features"))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
    terms = (
        features[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, lit(model.intercept))


def _build_labeled_examples(star: Star) -> DataFrame:
    """Build one example per insurer and pair of consecutive quarters that both have a loss ratio.

    Features only use data up to the first quarter of the pair; the label comes from the second.
    """
    quarter = col("quarter")
    expenses = col("despesa")
    revenue = when(col("receita") > 0, col("receita"))
    group_cols = [quarter_index(col("sk_data")).alias("quarter")]
    totals_df = aggregate_ledger_by_insurer(
        star.ledger, star.insurers_with(), group_cols, statement_totals()
    )
    insurer_window = Window.partitionBy("registro_ans").orderBy(quarter)
    ratio = clip(percent(expenses, revenue), *_LOSS_RATIO_RANGE)
    is_critical = percent_above(expenses, revenue, CRITICAL_RATIO).cast("double")
    has_next_quarter = lead(quarter).over(insurer_window) == quarter + 1
    features_df = totals_df.select(
        "registro_ans",
        quarter,
        percent(expenses, revenue).alias("previous_ratio"),
        array(ratio, avg(ratio).over(insurer_window), F.log(revenue)).alias("features"),
        when(has_next_quarter, lead(is_critical).over(insurer_window)).alias("label"),
    )
    materialized_df = materialize(features_df, "risk-examples")
    (latest_quarter,) = materialized_df.agg(F.max(quarter)).first()
    labeled_df = materialized_df.dropna(subset=["previous_ratio", "label"])
    return labeled_df.withColumn("held_out", quarter + 1 == latest_quarter)
