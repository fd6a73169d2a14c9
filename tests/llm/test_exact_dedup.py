"""Test block-based exact deduplication against a brute-force grouping by text."""

import hashlib
import itertools
import re
from collections import defaultdict

from starmart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import make_documents, sort_rows, generate_text
from tests.support import collect_sorted_tuples


def brute_force_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sort_rows(
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_matches_brute_force_on_short_texts_with_frequent_and_rare_blocks(spark):
    texts = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product("aé \n", repeat=n)
    ]
    result_df = find_exact_duplicates(make_documents(spark, texts), block_bytes=2).drop(
        "row_key"
    )
    assert collect_sorted_tuples(result_df) == brute_force_exact_dedup(texts)


def test_matches_brute_force_on_long_near_duplicates_and_skewed_group(spark):
    long_text = generate_text("long", 20_000)
    block = "x" * 1024
    texts = [
        long_text,
        long_text.replace(" ", "\t\r\n"),
        long_text[:-1] + "!",
        "!" + long_text[1:],
        f" {long_text}",
    ]
    texts += [
        block,
        block * 2,
        block * 3,
        block * 4,
        None,
        "",
        "\xa0",
        *["a hot text"] * 400,
    ]
    assert collect_sorted_tuples(
        find_exact_duplicates(make_documents(spark, texts)).drop("row_key")
    ) == brute_force_exact_dedup(texts)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (0, "c"),
        (None, "a  b"),
        (None, "d"),
        (None, "d"),
    ]
    docs = make_documents(spark, rows)
    assert collect_sorted_tuples(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        *[(None, None, 2, True)] * 2,
        (None, 1, 3, False),
        (0, 0, 2, True),
        (1, 0, 2, False),
        *[(1, 1, 3, True)] * 2,
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        make_documents(spark, [(None, "d"), (0, "c"), (1, "a b")])
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
