"""Test PII seed detection against a regex reference, and discovery of more PII by bootstrapping.

All addresses and numbers are synthetic.
"""

import random
import re
from dataclasses import replace

from starmart.llm.personal_data import find_personal_data
from tests.llm.support import make_documents
from tests.support import final_plan, collect_sorted_tuples


def passes_luhn(digits):
    return (
        sum(sum(divmod(int(d) * (n % 2 + 1), 10)) for n, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, d: 16 <= len(d) <= 19 and passes_luhn(d),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def brute_force_seeds(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def collect_spans(docs, condition="true"):
    result = find_personal_data(docs)
    rows = (
        replace(result, spans=result.spans.where(condition))
        .by_document()
        .orderBy("doc_id")
        .collect()
    )
    return [(row.doc_id, [(s.kind, s.start, s.end) for s in row.spans]) for row in rows]


def test_seeds_are_valid_leftmost_matches_of_each_format(spark):
    fragments = [
        *"ab@.-_+() \n😀é10",
        *(
            "a@b.c",
            "_d@e.f.g",
            "10.0.0.255",
            "1.2.3.256",
            "0000255.1.1.1",
            "99999999999.1.1.1",
        ),
        *("4111 1111-1111 1111", "4111111111111112", "+1 (555) 010-9999", "+12 34"),
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    expected = [(n, brute_force_seeds(text)) for n, text in enumerate(texts)]
    assert {kind for _, spans in expected for kind, *_ in spans} == set(
        REFERENCE_FORMATS
    )
    assert collect_spans(make_documents(spark, texts), "is_seed") == expected


def test_bootstrapping_iteratively_discovers_identifiers_and_contexts(spark):
    seed_texts = [f"Please call me on +1 555 010 {n:04d} today" for n in range(200)]
    local_numbers = [f"555-02{n:02d}" for n in range(20)]
    texts = [
        *seed_texts,
        *(f"You can call me on {number}." for number in local_numbers),
        *(f"Hotline: {number}" for number in local_numbers),
        "Our hotline: 0800 123 456, invoice 2024-0001",
        *(f"write to user{n}@example.org" for n in range(12)),
        "or write to jo(at)example.org",
    ]
    docs = make_documents(spark, texts)

    def discover_identifiers(iterations):
        spans_df = find_personal_data(docs, iterations=iterations).spans
        return set(
            collect_sorted_tuples(spans_df.where("NOT is_seed"), "kind", "value")
        )

    expected_first_pass = {("phone", number) for number in local_numbers} | {
        ("email", "jo(at)example.org")
    }
    assert discover_identifiers(1) == expected_first_pass
    assert discover_identifiers(3) == expected_first_pass | {("phone", "0800 123 456")}


def test_duplicate_seeds_and_ambiguous_contexts_do_not_bootstrap(spark):
    duplicate_texts = ["ring +1 555 010 0001"] * 50 + ["ring 123456"]
    ambiguous_texts = [f"the u{n}@example.org and the 1000{n:02d}" for n in range(30)]
    spans_df = find_personal_data(
        make_documents(spark, duplicate_texts + ambiguous_texts)
    ).spans
    assert collect_sorted_tuples(spans_df.groupBy("is_seed").count()) == [(True, 80)]
    assert not re.search("Python|Arrow|Pandas", final_plan(spans_df))


def test_edge_case_rows(spark):
    long_text = f"{'a' * 200_000} {'1' * 200_000} x@{'y.' * 50_000}z"
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "😀 a@b.c"),
        (3, "😀 a@b.c"),
        (4, long_text),
    ]
    assert collect_spans(make_documents(spark, [*rows, (5, "1.1.1.1 " * 5_000)])) == [
        (None, [("email", 0, 5)]),
        (1, []),
        (2, []),
        *[(3, [("email", 2, 7)])] * 2,
        (4, [("email", 400_002, len(long_text))]),
        (5, [("ip", start, start + 7) for start in range(0, 40_000, 8)]),
    ]


def test_empty_input(spark):
    assert collect_spans(make_documents(spark, [])) == []
