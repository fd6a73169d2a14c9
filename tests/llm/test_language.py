"""Test the lattice against brute-force segmentation, and language accuracy on held-out texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.language import fit_language_model
from starmart.llm.lattice import Lattice, PieceTrie
from starmart.llm.vocabulary import read_tiktoken_tokens, get_tokenizer_path
from tests.llm.support import make_documents, generate_text
from tests.support import create_df, collect_sorted_tuples

LABELED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "de": "ung sch ein ver lich keit ä ge en",
    "es": "ción ado que ña os es ll mente en",
    "ru": "про ст ов ни ка ть ый",
}


def enumerate_segmentations(data, pieces):
    if not data:
        return [[]]
    prefixes = [piece for piece in pieces if data.startswith(piece)]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(data[len(prefix) :], pieces)
    ]


@pytest.fixture(scope="module")
def pieces():
    return read_tiktoken_tokens(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def model(spark, pieces):
    rows = [
        (n, generate_text(n, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(10)
    ]
    edge_cases = [(None, None, "de"), (1, "", "fr"), (2, "unlabelled", None)]
    return fit_language_model(
        create_df(spark, rows + edge_cases, LABELED_SCHEMA), pieces
    )


def test_forward_backward_sums_over_all_segmentations():
    trie = PieceTrie(
        [b" a", b"ab", b"ba", b"aba", b" abab", b"bb", "é".encode(), b"b a"]
    )
    probs = np.random.default_rng(1).uniform(0.01, 0.2, len(trie.pieces))
    prob_by_piece = dict(zip(trie.pieces, probs, strict=True))
    words = ["ababab", "a", "bbbéab", "z"]
    log_likelihoods = []
    expected_counts = Counter()
    for word in words:
        segmentations = enumerate_segmentations(f" {word}".encode(), trie.pieces)
        weights = [
            math.prod(map(prob_by_piece.get, segmentation))
            for segmentation in segmentations
        ]
        log_likelihoods.append(math.log(sum(weights)))
        for segmentation, weight in zip(segmentations, weights, strict=True):
            for piece in segmentation:
                expected_counts[piece] += weight / sum(weights)

    lattice = Lattice(trie, pa.array(words))
    edge_weights = np.log(probs)[lattice.pieces]
    assert lattice.log_likelihoods(edge_weights) == pytest.approx(
        log_likelihoods, rel=1e-5
    )
    actual_counts = np.bincount(
        lattice.pieces, lattice.edge_posteriors(edge_weights), len(trie.pieces)
    )
    assert actual_counts == pytest.approx(
        [expected_counts[piece] for piece in trie.pieces], abs=1e-4
    )


def test_classifies_short_held_out_texts(spark, model):
    langs = list(SYLLABLES) * 30
    texts = [
        generate_text(f"new {n}", 6, SYLLABLES[lang]).upper()
        for n, lang in enumerate(langs)
    ]
    predictions = collect_sorted_tuples(model.predict(make_documents(spark, texts)))
    assert [lang for _, lang, _ in predictions] == langs
    assert all(0.9 < score <= 1 for *_, score in predictions)


def test_handles_edge_case_documents(spark, model):
    mostly_spanish = f"{generate_text(1, 20_000, SYLLABLES['de'])} {generate_text(2, 90_000, SYLLABLES['es'])}"
    long_word = generate_text(3, 20_000, SYLLABLES["ru"]).replace(" ", "")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, mostly_spanish),
        (5, long_word),
        (5, long_word),
    ]
    assert collect_sorted_tuples(
        model.predict(make_documents(spark, [*rows, (None, long_word)]))
    ) == [
        (None, "ru", 1.0),
        *[(doc_id, "und", 0.0) for doc_id in (1, 2, 3)],
        (4, "es", 1.0),
        *[(5, "ru", 1.0)] * 2,
    ]
    assert collect_sorted_tuples(model.predict(make_documents(spark, [None]))) == [
        (0, "und", 0.0)
    ]
    assert model.predict(make_documents(spark, [])).isEmpty()


def test_breaks_ties_alphabetically(spark, pieces):
    tied_model = fit_language_model(
        create_df(spark, [(1, "a", "yy"), (2, "a", "xx")], LABELED_SCHEMA), pieces, 1
    )
    assert collect_sorted_tuples(tied_model.predict(make_documents(spark, ["a"]))) == [
        (0, "xx", 0.5)
    ]


def test_predicts_undetermined_without_training_data(spark, pieces):
    untrained_model = fit_language_model(create_df(spark, [], LABELED_SCHEMA), pieces)
    assert collect_sorted_tuples(
        untrained_model.predict(make_documents(spark, ["words"]))
    ) == [(0, "und", 0.0)]


def test_rejects_too_many_languages(spark, pieces):
    labeled_df = create_df(spark, [(n, "a", str(n)) for n in range(3)], LABELED_SCHEMA)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(labeled_df, pieces, max_languages=2)
