"""Test toxicity features and held-out accuracy. The insults are synthetic."""

import random

import pyarrow as pa
import pytest

from starmart.llm.toxicity import fit_toxicity_model
from starmart.llm.toxicity_features import FEATURES, Lexicon
from tests.llm.support import make_documents, generate_text
from tests.support import create_df, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
SYNTHETIC_INSULTS = ["zorgblat", "zorgwit", "Snarfo", "snarfle!"]


def message(number):
    rng = random.Random(number)
    words = generate_text(number, 40 + number % 100).split()
    for _ in range(4 if number % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(SYNTHETIC_INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    docs = make_documents(spark, [*map(message, range(300)), (1, None)])
    return fit_toxicity_model(docs, create_df(spark, labels, LABELS_SCHEMA), n_trees=5)


def test_features_match_hand_computed_values():
    texts = ["YOU 1d!ot, zorg! a b c d e st.u.pid zorgs", "", "you"]
    features = Lexicon(["zorg"], ["a"], ["zorg"]).measure(
        pa.record_batch({"text": texts})
    )
    assert tuple(features) == FEATURES
    assert {name: values[0] for name, values in features.items()} == pytest.approx(
        {
            "offensive_density": 3 / 20,
            "offensive_count": 3,
            "seed_density": 2 / 20,
            "sure_density": 1 / 20,
            "likely_density": 1 / 20,
            "stem_density": 2 / 20,
            "second_person_density": 1 / 20,
            "addressed_share": 2 / 3,
            "capital_rate": 3 / 32,
            "punctuation_rate": 5 / 32,
            "exclamation_rate": 2 / 20,
            "obfuscation_rate": 2 / 20,
            "log_words": 2.397895,
        }
    )
    assert not any(values[1] for values in features.values())


def test_scores_unseen_texts_with_learned_lexicon(spark, model):
    assert set(model.lexicon.sure) == {"zorgblat", "zorgwit", "snarfo", "snarfle"}
    scores = collect_sorted_tuples(
        model.score(make_documents(spark, [(n, message(n)) for n in range(300, 500)]))
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert [n for n, score in scores if score >= 0.7] == list(range(300, 500, 5))


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    text_with_toxic_suffix = f"{generate_text('long', 100_000)} {'z0rgbl@t ' * 5_000}"
    rows = [
        (None, message(0)),
        (1, None),
        (2, ""),
        (3, message(1)),
        (3, message(1)),
        (4, text_with_toxic_suffix),
    ]
    scores = [
        (n, round(score))
        for n, score in collect_sorted_tuples(model.score(make_documents(spark, rows)))
    ]
    assert scores == [(None, 1), (1, 0), (2, 0), (3, 0), (3, 0), (4, 1)]
    assert model.score(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_single_class_labels_give_constant_score(spark, labels, score):
    docs = make_documents(spark, ["a", None])
    scores_df = fit_toxicity_model(docs, create_df(spark, labels, LABELS_SCHEMA)).score(
        docs
    )
    assert collect_sorted_tuples(scores_df) == [(0, score), (1, score)]


def test_fits_with_only_two_labels(spark):
    docs = make_documents(spark, ["a", "b", None])
    scores_df = fit_toxicity_model(
        docs, create_df(spark, [(0, 0), (1, 1)], LABELS_SCHEMA), n_trees=2
    ).score(docs)
    assert collect_sorted_tuples(scores_df) == [(0, 0.5), (1, 0.5), (2, 0.5)]
