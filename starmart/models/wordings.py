"""Cross-check the keyword rules with an account group classifier trained on the stored ledger.

The model is a logistic regression on hashed character n-grams. Unseen n-grams have near-zero
weight, so an entirely new description falls back to the intercepts. Naive Bayes would instead
assign it to the rarest group, with a confidence that grows with the size of the ledger.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    count,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
)

from starmart.functions.accounts import ACCOUNT_RULES, OTHER, Rules
from starmart.plans.accounts import classify_descriptions
from starmart.session import materialize, new_scratch_path
from starmart.sources.layouts import BALANCES, Batch
from starmart.star import Star

# N-grams are hashed into this many buckets, so the model size is independent of the ledger.
_HASH_BUCKETS = 1 << 16
_NGRAM_LENGTH = 5

# Portuguese accented letters and their unaccented equivalents.
_ACCENTED = "áàâãçéêíóôõúü"
_PLAIN = "aaaaceeiooouu"


def suggest_groups(batch: Batch, star: Star, rules: Rules = ACCOUNT_RULES) -> DataFrame:
    """Return the rule-based and predicted account groups for each description in the batch.

    Both ledgers are first aggregated to distinct descriptions. Training weights each description
    by its row count, which is equivalent to training on the individual rows.
    """
    descriptions_df = (
        classify_descriptions(batch[BALANCES].filter(isnotnull("descricao")), rules)
        .select("descricao", "row_count", col("grupo_conta").alias("rule_group"))
        .withColumn("grams", _extract_char_ngrams(col("descricao")))
    )
    predictions_df = _predict_account_groups(
        materialize(_get_labeled_descriptions(star.ledger), "wordings"), descriptions_df
    )
    return predictions_df.select(
        "descricao", "row_count", "rule_group", "suggested_group", "confidence"
    )


def _predict_account_groups(
    train_df: DataFrame, descriptions_df: DataFrame
) -> DataFrame:
    """Train on `train_df`, then add `suggested_group` and `confidence` to `descriptions_df`."""
    indexer = StringIndexer(inputCol="grupo_conta", outputCol="label").fit(train_df)
    groups = list(indexer.labels) or [OTHER]
    if len(groups) == 1:
        return descriptions_df.withColumns(
            {"suggested_group": lit(groups[0]), "confidence": lit(1.0)}
        )

    vectorizer = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    # Standardization would give an n-gram seen once as much influence as a predictive keyword.
    classifier = LogisticRegression(
        weightCol="weight", regParam=0.01, standardization=False, maxIter=30
    )
    model = classifier.fit(vectorizer.transform(indexer.transform(train_df)))
    if len(groups) == 2:
        # A binary model's summary references the SparkSession, which is not serializable once it
        # has run an `Observation`. Save and reload the model to drop the summary.
        model_path = new_scratch_path(train_df.sparkSession, "wording-model")
        model.save(model_path)
        model = LogisticRegressionModel.load(model_path)
    return model.transform(vectorizer.transform(descriptions_df)).withColumns(
        {
            "suggested_group": lit(groups)[col("prediction").cast("int")],
            "confidence": array_max(vector_to_array(col("probability"))),
        }
    )


def _get_labeled_descriptions(ledger_df: DataFrame) -> DataFrame:
    return (
        ledger_df.filter(isnotnull("descricao_conta") & isnotnull("grupo_conta"))
        .groupBy("descricao_conta", "grupo_conta")
        .agg(count("*").alias("weight"))
        .select(
            _extract_char_ngrams(col("descricao_conta")).alias("grams"),
            "grupo_conta",
            "weight",
        )
    )


def _extract_char_ngrams(description: Column) -> Column:
    """Extract overlapping character n-grams, so plurals and spelling variants share most features.

    Text shorter than the n-gram length is returned as a single n-gram.
    """
    without_marks = regexp_replace(lower(description), r"\p{M}", "")
    unaccented = translate(without_marks, _ACCENTED, _PLAIN)
    normalized = regexp_replace(concat(lit(" "), unaccented, lit(" ")), r"\P{L}+", " ")
    return regexp_extract_all(normalized, lit(f"(?=(.{{{_NGRAM_LENGTH}}}|^.+))"), 1)
