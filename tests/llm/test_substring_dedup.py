"""Test anchor-based substring deduplication against a brute-force comparison of all windows."""

import math
import random

import pyarrow as pa
import pytest

from starmart.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    Anchoring,
    remove_duplicate_substrings,
)
from tests.llm.support import make_documents, sort_rows, generate_text, split_words
from tests.support import collect_sorted_tuples


def brute_force_substring_dedup(rows, window):
    def iter_windows(text):
        words = split_words(text)
        return enumerate(
            tuple(words[n : n + window]) for n in range(len(words) - window + 1)
        )

    def get_rank(doc_id):
        return math.inf if doc_id is None else doc_id

    min_ranks, results = {}, []
    for doc_id, text in rows:
        for _, passage in iter_windows(text):
            min_ranks[passage] = min(min_ranks.get(passage, math.inf), get_rank(doc_id))
    for doc_id, text in rows:
        starts = [
            start
            for start, passage in iter_windows(text)
            if min_ranks[passage] < get_rank(doc_id)
        ]
        removed_indices = {start + n for start in starts for n in range(window)}
        kept_words = [
            word for n, word in enumerate(split_words(text)) if n not in removed_indices
        ]
        results.append(
            (
                doc_id,
                len(kept_words) + len(removed_indices),
                len(removed_indices),
                " ".join(kept_words),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_50_word_duplicates_at_any_offset_but_keeps_49(spark):
    texts = []
    for offset in range(31 * 31):
        passage = generate_text(f"passage {offset}", 50 if offset % 10 else 49)
        texts += [
            f"{f'{side}{offset} ' * n}{passage}"
            for side, n in zip("ab", divmod(offset, 31))
        ]
    rows = list(enumerate(texts))
    actual = collect_sorted_tuples(
        remove_duplicate_substrings(make_documents(spark, rows, partitions=8))
    )
    assert actual == brute_force_substring_dedup(rows, 50)
    assert [row[2] for row in actual[1::2]] == [
        50 if n % 10 else 0 for n in range(31 * 31)
    ]


@pytest.mark.parametrize(("window", "partitions"), [(1, 2), (5, 1), (12, 7)])
def test_overlapping_duplicates_with_small_vocabulary(spark, window, partitions):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(80)]
    rows = [(rng.choice([None, *range(-5, 60)]), text) for text in texts]
    result_df = remove_duplicate_substrings(
        make_documents(spark, rows, partitions), window
    )
    assert collect_sorted_tuples(result_df) == brute_force_substring_dedup(rows, window)


def test_edge_case_rows_and_passage_shared_by_most_documents(spark):
    shared_text = generate_text("common", 60)
    long_text = generate_text("long", 120_000)
    rows = [
        *(
            (n, f"{generate_text(n, n % 40)}\n{shared_text}\t{generate_text(-n, 5)}")
            for n in range(10, 300)
        ),
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, shared_text),
            (4, shared_text),
            (None, shared_text),
        ],
        *[
            (5, long_text),
            (6, f"intro {long_text[5_000:300_000]}"),
            (7, "la " * 500),
            (8, "la " * 70),
        ],
    ]
    assert collect_sorted_tuples(
        remove_duplicate_substrings(make_documents(spark, rows))
    ) == brute_force_substring_dedup(rows, 50)


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).isEmpty()


def test_task_deduplicates_hashes_across_chunks():
    anchoring = Anchoring.for_window(50)
    passage = generate_text("everywhere", 50)
    columns = {"text": [passage] * 3, "variant": [0] * 3, "starts": [[0]] * 3}
    chunks = [
        pa.record_batch(columns | {"rank": [n, n + 1, n + 2]}) for n in range(0, 30, 3)
    ]
    for step in (anchoring.anchors, anchoring.extend):
        emitted = pa.concat_tables(map(pa.table, step(iter(chunks))))
        ranks_per_key = emitted.group_by("key").aggregate([("rank", "count_distinct")])
        assert set(ranks_per_key["rank_count_distinct"].to_pylist()) == {1}
        assert set(emitted.filter(emitted["settled"])["rank"].to_pylist()) >= set(
            range(1, 30)
        )


def test_result_is_independent_of_chunk_boundaries(spark, monkeypatch):
    rows = [
        (n // 3, f"{generate_text(n, n % 40)} {generate_text(f'shared{n // 30}', 60)}")
        for n in range(120)
    ]
    docs = make_documents(spark, rows, partitions=2)
    single_chunk_result = collect_sorted_tuples(remove_duplicate_substrings(docs))
    monkeypatch.setattr("starmart.llm.substring_dedup._CHUNK_BYTES", 1_500)
    assert (
        collect_sorted_tuples(remove_duplicate_substrings(docs)) == single_chunk_result
    )
    assert sum(n_removed >= 60 for _, _, n_removed, _ in single_chunk_result) == 108
