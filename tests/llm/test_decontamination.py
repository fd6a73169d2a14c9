"""Test the q-gram filtered search against a brute-force edit distance computation."""

import random

import numpy as np
import pytest

from starmart.llm import qgram_search
from starmart.llm.decontamination import MatchConfig, decontaminate, find_leaks
from starmart.llm.qgram_search import PassageIndex
from tests.llm.support import make_documents, generate_text
from tests.support import create_df, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between `passage` and any substring of `text`."""
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for n, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[n] + (passage_char != text_char),
                    prev_row[n + 1] + 1,
                    row[n] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, n_edits, rng, alphabet):
    chars = list(text)
    for _ in range(n_edits):
        position = rng.randrange(len(chars))
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        chars[position : position + n_deleted] = rng.choices(alphabet, k=n_inserted)
    return "".join(chars)


def codes(text):
    return np.array([ord(char) for char in text], np.uint32)


@pytest.mark.parametrize(
    ("alphabet", "error_rate"), [("ab", 0.1), ("abcdé", 0.2), ("abc", 0)]
)
def test_qgram_search_finds_all_matches_within_error_rate(
    monkeypatch, alphabet, error_rate
):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", 40)
    rng, n_matched = random.Random(alphabet), 0

    def generate_string(min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    passages = [generate_string(20, 50) for _ in range(4)]
    index = PassageIndex(list(map(codes, passages)), error_rate)
    for _ in range(150):
        quote = apply_random_edits(
            rng.choice(passages), rng.randint(0, 9), rng, alphabet
        )
        text, min_edits = generate_string(0, 20) + quote + generate_string(0, 20), {}
        for passage_id, edits, _, _ in index.search(codes(text)):
            min_edits[passage_id] = min(edits, min_edits.get(passage_id, edits))
        distances = {
            n: min_substring_edit_distance(passage, text)
            for n, passage in enumerate(passages)
        }
        assert min_edits == {
            n: d for n, d in distances.items() if d <= error_rate * len(passages[n])
        }
        n_matched += bool(min_edits)
    assert 10 < n_matched < 150


def test_finds_leaks_despite_case_punctuation_typos_and_truncation(spark):
    short_item = generate_text("short", 15)
    long_item = generate_text("long", 150)
    with_typos = apply_random_edits(short_item, 5, random.Random(1), "xyz")
    texts = [
        f"😀 Quiz:\n{short_item}?",
        f"{generate_text(1, 50)} {short_item.upper().replace(' ', ',  ')}",
        f"{with_typos} {generate_text(2, 50)}",
        f"{generate_text(3, 90_000)} {long_item[300:550]}",
        f"{generate_text(4, 50)} {short_item[: len(short_item) // 2]}",
        short_item[len(short_item) // 2 :],
        generate_text(6, 500),
    ]
    docs = make_documents(spark, texts, 1)
    benchmark = create_df(spark, [(7, short_item), (8, long_item)], ITEMS_SCHEMA)
    result = find_leaks(docs, benchmark)
    report = result.report().orderBy("doc_id").collect()

    assert [row.contaminated for row in report] == [True] * 4 + [False] * 3
    assert [quote.item_id for row in report for quote in row.quotes] == [7, 7, 7, 8]
    assert tuple(report[0].quotes[0]) == (7, 8, 8 + len(short_item), 0)
    assert report[2].quotes[0].edits == min_substring_edit_distance(
        short_item, " ".join(texts[2].split())
    )
    assert collect_sorted_tuples(
        find_leaks(docs, benchmark, shard_chars=800).leaks
    ) == collect_sorted_tuples(result.leaks)


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text("item", 15)
    repetitive_item = "a" * 100
    items = [
        (1, item),
        (1, item),
        (None, repetitive_item),
        (2, None),
        (3, ""),
        (4, "yes"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "yes"),
        (3, "\0"),
        (3, "\0"),
        (4, "unrelated"),
    ]
    docs = make_documents(
        spark, [*clean_rows, (4, item), (4, item), (None, item), (5, "a" * 30_000)]
    )
    decontaminated_df = decontaminate(docs, create_df(spark, items, ITEMS_SCHEMA))
    assert collect_sorted_tuples(decontaminated_df) == collect_sorted_tuples(
        make_documents(spark, clean_rows)
    )


def test_handles_empty_inputs(spark):
    item = generate_text("item", 15)
    assert (
        decontaminate(
            make_documents(spark, [item]), create_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert decontaminate(
        make_documents(spark, []), create_df(spark, [(1, item)], ITEMS_SCHEMA)
    ).isEmpty()


def test_rejects_error_rate_that_matches_everything():
    with pytest.raises(ValueError, match="error_rate"):
        MatchConfig(error_rate=1)
