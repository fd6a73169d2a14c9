"""Test sketches, linking and near-duplicate detection against brute-force pairwise comparison."""

import itertools
import random
import string

import numpy as np
import pytest

from starmart.llm.linking import connected_components, link_within_groups
from starmart.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from starmart.llm.setsketch import estimate_jaccard, merge, sketch
from tests.llm.support import (
    brute_force_components,
    make_documents,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import create_df, collect_sorted_tuples

ELEMENTS = np.random.default_rng(0).integers(0, 1 << 64, 400_000, np.uint64)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_sketch(elements):
    return sketch(elements, np.zeros(len(elements), int), 1)[0]


def brute_force_near_dedup(texts):
    def get_shingles(text):
        words = split_words((text or "").translate(ASCII_LOWER))
        return {
            " ".join(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = list(map(get_shingles, texts))
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 7 * len(a & b) >= 3 * (len(a) + len(b))
    ]
    roots = brute_force_components(len(texts), edges)
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


@pytest.mark.parametrize("size", [2, 50, 400_000])
def test_merged_sketches_equal_sketch_of_union(size):
    sketches = build_sketch(ELEMENTS[: size // 2]), build_sketch(
        ELEMENTS[size // 3 : size]
    )
    assert (merge(*sketches) == build_sketch(ELEMENTS[:size][::-1])).all()


@pytest.mark.parametrize(
    ("first", "last"), [(0, 700), (100, 800), (350, 1_400), (700, 900)]
)
def test_jaccard_estimate_is_close_to_exact_similarity(first, last):
    trials = ELEMENTS[: 40 * 1_400].reshape(40, -1)
    sizes = np.array([last - first])
    estimates = [
        estimate_jaccard(
            build_sketch(t[:700]), 700, build_sketch(t[first:last])[None], sizes
        )
        for t in trials
    ]
    assert np.mean(estimates) == pytest.approx((700 - first) / last, abs=0.015)
    assert np.std(estimates) < 0.04


def test_connected_components_on_long_paths_and_random_edges(spark):
    rng = random.Random(2)
    shuffled = rng.sample(range(100, 200), 100)
    edges = [*itertools.pairwise(range(100)), *itertools.pairwise(shuffled), (7, 7)]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(120)]
    expected = brute_force_components(400, edges)
    result_df = connected_components(create_df(spark, edges, "node long, parent long"))
    assert collect_sorted_tuples(result_df) == [
        (node, expected[node]) for node in sorted({*itertools.chain(*edges)})
    ]


def test_blocked_linking_preserves_components_and_bounds_task_size(spark):
    def build_matcher(block):
        assert len(block) < 200
        positions = block["place"].to_numpy()
        return (
            lambda member, candidates: abs(positions[candidates] - positions[member])
            <= 1
        )

    rng = random.Random(3)
    positions = [0] * 300 + [1, 2, 3] + [rng.randint(10, 900) for _ in range(200)]
    rows = [(7, node, 1, position) for node, position in enumerate(positions)]
    members_df = create_df(spark, rows, "group long, node long, weight int, place int")
    edges = collect_sorted_tuples(
        link_within_groups(members_df, build_matcher, block_weight=50)
    )
    pairs = itertools.combinations(range(len(positions)), 2)
    matching_pairs = [(a, b) for a, b in pairs if abs(positions[a] - positions[b]) <= 1]
    n_nodes = len(rows)
    assert brute_force_components(n_nodes, edges) == brute_force_components(
        n_nodes, matching_pairs
    )
    assert len(edges) < len(matching_pairs) / 5


def test_pairs_at_and_just_below_threshold(spark):
    texts = []
    for pair in range(60):
        words = [f"w{pair}-{n}" for n in range(104)]
        texts += [" ".join(words), " ".join(words[: 79 - pair % 2])]
    actual = collect_sorted_tuples(
        find_near_duplicates(make_documents(spark, texts)).drop("row_key")
    )
    assert actual == brute_force_near_dedup(texts)
    assert [kept for *_, kept in actual[1::2]] == [False, True] * 30


def test_lsh_bands_adapt_to_custom_threshold(spark):
    spans = [range(60), range(20, 80), range(41, 101)]
    texts = [
        " ".join(f"w{group}-{n}" for n in span) for group in range(30) for span in spans
    ]
    result_df = find_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(0.5, shingle_words=1)
    )
    assert collect_sorted_tuples(result_df.filter("NOT kept"), "doc_id") == [
        (n,) for n in range(1, 90, 3)
    ]


def test_large_groups_chains_boilerplate_and_edge_cases(spark):
    base = generate_text("base", 100)
    boilerplate = generate_text("boilerplate", 70)
    long_text = generate_text("long", 100_000)
    chain = itertools.accumulate(
        range(12),
        lambda t, n: replace_random_words(t, n, 2),
        initial=generate_text("c", 100),
    )
    texts = [
        *(replace_random_words(base, n, 1 + n % 4) for n in range(700)),
        *(f"{boilerplate} {generate_text(n, 8 + n % 30)}" for n in range(700)),
        *chain,
        *[generate_text("copied", 30)] * 50,
        *[
            None,
            "",
            " \n",
            "One two",
            "ONE\ttwo ",
            "two one",
            "É",
            "é",
            long_text,
            replace_random_words(long_text, 0, 99),
        ],
    ]
    random.Random(4).shuffle(texts)
    result_df = find_near_duplicates(make_documents(spark, texts)).drop("row_key")
    assert collect_sorted_tuples(result_df) == brute_force_near_dedup(texts)


def test_finds_all_duplicates_in_large_group_just_below_threshold(spark):
    template = generate_text("template", 84)
    section = generate_text("section", 25)
    pages = [f"{template} {generate_text(n, 16 + n % 14)}" for n in range(1_300)]
    texts = [
        *pages,
        *(replace_random_words(pages[n], n, 1 + n % 4) for n in range(0, 1_300, 20)),
        *(
            f"{template} {section} {generate_text(-n, 17 + n % 9)}"
            for n in range(1, 60)
        ),
        f"{template} {generate_text('short', 10)}",
        " ".join(template.split()[:70]),
    ]
    random.Random(6).shuffle(texts)
    actual = collect_sorted_tuples(
        find_near_duplicates(make_documents(spark, texts)).drop("row_key")
    )
    assert actual == brute_force_near_dedup(texts)
    assert 1_000 < sum(kept for *_, kept in actual) < len(pages)


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    text = generate_text("text", 80)
    other_text = generate_text("other", 80)
    expected = [(1, text), (1, other_text), (None, "alone"), (3, None), (4, None)]
    duplicates = [
        (1, text),
        (None, replace_random_words(text, 0, 1)),
        (2, replace_random_words(other_text, 0, 1)),
    ]
    docs = make_documents(spark, expected + duplicates)
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == collect_sorted_tuples(
        make_documents(spark, expected)
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
