"""Test prefix filtering (regrouping by rare elements) against brute-force pairwise comparison."""

import itertools
import random
from collections import defaultdict

import pytest

from starmart.llm.near_dedup import SimilarityConfig
from starmart.llm.prefix_filter import regroup_by_prefix
from tests.support import create_df, collect_sorted_tuples

BLOCKS_SCHEMA = (
    "group long, block long, node long, pivot boolean, n_shingles long, text string"
)


def get_groups_by_node(
    spark, word_sets, pivots, threshold=0.75, tree_of=lambda node: node
):
    """Split one group into three blocks, regroup by prefix and return each node's new groups."""
    rows = [
        (0, n % 3, n, False, len(words), " ".join(words))
        for n, words in enumerate(word_sets)
    ]
    for block, (n, words) in itertools.product(
        range(3), enumerate(pivots, start=len(word_sets))
    ):
        rows.append((0, block, n, True, len(words), " ".join(words)))
    roots = [(0, n, tree_of(n)) for n in range(len(word_sets))]
    trees_df = create_df(spark, roots, "group long, node long, parent long")
    config = SimilarityConfig(threshold, shingle_words=1)
    result_df = regroup_by_prefix(
        create_df(spark, rows, BLOCKS_SCHEMA),
        trees_df,
        config.shingle_sets,
        config.ratio,
    )
    groups = defaultdict(set)
    for group, node in collect_sorted_tuples(result_df):
        groups[node].add(group)
    return groups


def make_page_words(page_id, unique_words, template_words=120):
    return {f"t{n}" for n in range(template_words)} | {
        f"p{page_id}-{n}" for n in range(unique_words)
    }


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_every_similar_pair_shares_a_group(spark, threshold):
    rng, word_sets = random.Random(5), []
    for cluster in range(150):
        words = [f"f{cluster}-{n}" for n in range(rng.randint(1, 12))]
        word_sets += [
            set(rng.sample(words, rng.randint(1, len(words)))) for _ in range(4)
        ]
    groups = get_groups_by_node(spark, word_sets, word_sets[::7], threshold)
    pairs = itertools.combinations(enumerate(word_sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if len(a & b) >= threshold * len(a | b)]
    assert len(edges) > 100
    assert all(groups[i] & groups[j] for i, j in edges)


def test_shared_template_groups_only_pages_with_few_unique_words(spark):
    similar_pair = [make_page_words(0, 5), make_page_words(1, 35)]
    word_sets = [
        *similar_pair,
        make_page_words(2, 0, template_words=90),
        *(make_page_words(n, 36 + n % 9) for n in range(3, 200)),
    ]
    groups = get_groups_by_node(spark, word_sets, [make_page_words(-1, 40)])
    assert groups[0] & groups[1]
    assert set(groups) <= {0, 1, 2}


def test_already_connected_nodes_are_not_regrouped(spark):
    word_sets = [make_page_words(n, 2) for n in range(30)]
    assert not get_groups_by_node(
        spark, word_sets, [make_page_words(-1, 2)], tree_of=lambda node: 0
    )
