"""Test importance resampling: quality filtering and sampling in proportion to weight."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmart.llm.quality import (
    ImportanceModel,
    kth_largest,
    resample,
    resample_by_labels,
)
from tests.llm.support import make_documents, generate_text
from tests.support import create_df, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed):
    """Generate low-quality text: all caps, symbol-heavy or a single repeated word."""
    words = generate_text(f"junk {seed}", 150).split()
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * 150][
        seed % 3
    ]


def test_keeps_unlabelled_clean_documents_and_drops_low_quality(spark):
    docs = make_documents(
        spark,
        [
            generate_low_quality_text(n) if n % 5 == 0 else generate_text(n, 150)
            for n in range(300)
        ],
    )
    labels_df = create_df(
        spark, [(n, int(n % 5 > 0)) for n in range(150)], LABELS_SCHEMA
    )
    sample = resample_by_labels(docs, labels_df)

    assert collect_sorted_tuples(sample.verdicts(), "doc_id", "kept") == [
        (n, n % 5 > 0) for n in range(300)
    ]
    assert collect_sorted_tuples(sample.keep(docs)) == collect_sorted_tuples(
        docs.filter("doc_id % 5 > 0")
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_documents(spark, [generate_text(n, 60) for n in range(60)])
    labels_df = create_df(spark, [(n, 1) for n in range(20)], LABELS_SCHEMA)
    assert resample_by_labels(docs, labels_df).keep(docs).count() == 60


def test_weight_is_target_to_raw_likelihood_ratio(spark):
    raw_docs = make_documents(spark, ["a"] * 10 + ["b"] * 30)
    target_docs = make_documents(spark, ["a"] * 20)
    log_weight = ImportanceModel.fit(raw_docs, target_docs).log_weight(col("text"))
    actual = dict(
        collect_sorted_tuples(
            make_documents(spark, ["a", "b", "b a", "c", ""]).select("text", log_weight)
        )
    )
    # Target counts are 20 and 0; the raw distribution predicts 5 and 15. Smoothing adds 5 to each.
    a, b = math.log(25 / 10), math.log(5 / 20)
    assert actual == pytest.approx({"a": a, "b": b, "b a": a + b, "c": 0, "": 0})


def test_documents_are_sampled_in_proportion_to_weight(spark):
    # Two words yield three n-grams and one word yields one, so the weight ratio is 4:1.
    model = ImportanceModel(np.full(8, math.log(2)))
    docs = make_documents(spark, ["a b", "a"] * 10_000)
    sampled_docs = resample(docs, model, 1_000).keep(docs)
    assert sampled_docs.count() == 1_000
    assert 750 < sampled_docs.filter("text = 'a b'").count() < 840
    assert collect_sorted_tuples(
        resample(docs.repartition(7), model, 1_000).keep(docs)
    ) == collect_sorted_tuples(sampled_docs)


def test_kth_largest_is_exact_with_ties(spark):
    rng = random.Random(1)
    values = [0.5] * 10_000 + [rng.random() for _ in range(20_000)]
    df = create_df(spark, [(value,) for value in values], "v double")
    descending = [math.inf, *sorted(values, reverse=True), -math.inf]
    for k in (0, 1, 7_777, 15_000, 30_000, 30_001):
        assert kth_largest(df, "v", k) == descending[k]


@pytest.mark.parametrize(
    ("labels", "kept"),
    [([], True), ([(None, 1), (1, None)], True), ([(1, 0), (1, 0)], False)],
)
def test_edge_case_rows_without_usable_target(spark, labels, kept):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "b c"),
        (3, "b c"),
        (4, "word " * 300_000),
    ]
    result_df = resample_by_labels(
        make_documents(spark, rows), create_df(spark, labels, LABELS_SCHEMA)
    ).verdicts()
    expected = [
        (doc_id, 0.0, kept and doc_id not in (1, 2)) for doc_id in (None, 1, 2, 3, 3, 4)
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "log_weight", "kept") == expected


def test_empty_input(spark):
    sample = resample_by_labels(
        make_documents(spark, []), create_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert sample.verdicts().isEmpty()
