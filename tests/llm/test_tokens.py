"""Test encoding, decoding and token counting against the `tokenizers` library."""

import itertools
import json
import random
from array import array
from dataclasses import dataclass, replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import bpe
from starmart.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from starmart.llm.transducers import (
    Decoder,
    Encoder,
    BpeMerger,
    compute_lookahead_bytes,
)
from starmart.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.support import make_documents, sort_rows, generate_text
from tests.support import create_df, collect_sorted_tuples

FRAGMENTS = [
    *"aet's rlvdm \n\t\x1c\x85\xa0　.!7²\0ßİΣσȩ́́中😀각",
    *(
        "'re",
        "'ll",
        "the",
        "ING",
        "    ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
        "</w>",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "It's <|endoftext|> done"),
    *[(3, "Ünï  cödé\n")] * 2,
    (4, generate_text("long", 40_000)),
    (
        5,
        generate_text("unbroken", 15_000).replace(" ", "")
        + "=" * 3_000
        + " " * 70_000
        + "x",
    ),
]


@dataclass
class TokenizerPair:
    """A tokenizer file loaded by both the reference library and our implementation."""

    library: Tokenizer
    vocabulary: Vocabulary

    def __post_init__(self):
        self.lookahead = compute_lookahead_bytes(self.vocabulary)
        self.encoder = Encoder(self.vocabulary, self.lookahead)
        self.decoder = Decoder(self.vocabulary)
        self.counter = TokenCounter(
            self.vocabulary, find_single_token_strings(self.vocabulary), self.lookahead
        )

    def __repr__(self):
        return f"Subject({len(self.vocabulary.spellings)} tokens)"

    def ids(self, text):
        return self.library.encode(text or "", add_special_tokens=False).ids

    def text(self, ids):
        return self.library.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def subject(request):
    path = get_tokenizer_path(request.param)
    return TokenizerPair(Tokenizer.from_file(str(path)), Vocabulary.read(path))


def feed_in_chunks(transducer, sequence, chunk_size):
    outputs = [
        transducer.feed(sequence[n : n + chunk_size], False)
        for n in range(0, len(sequence), chunk_size)
    ]
    flushed = transducer.feed(sequence[:0], True)
    return flushed[:0].join([*outputs, flushed])


def make_toy_vocabulary(vocabulary, merges):
    """Build a vocabulary of single bytes and the given merges."""
    contents = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in merges
    ]
    return replace(
        vocabulary,
        contents=contents,
        ranks={
            tuple(map(contents.index, pair)): rank for rank, pair in enumerate(merges)
        },
        products=list(range(256, len(contents))),
        byte_ids=list(range(256)),
        last_byte_ids=list(range(256)),
    )


@settings(max_examples=600, deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_chunked_encoding_and_token_count_match_reference(subject, text, chunk_size):
    assert array(
        "I", feed_in_chunks(subject.encoder, text, chunk_size)
    ).tolist() == subject.ids(text)
    assert subject.counter.count(text) == len(subject.ids(text))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 255) | st.integers(0, 49_407), max_size=30),
    st.integers(1, 5),
)
def test_chunked_decoding_matches_reference(subject, ids, chunk_size):
    assert feed_in_chunks(subject.decoder, ids, chunk_size) == subject.text(ids)


def test_long_word_streams_through_bounded_buffer(subject):
    subwords = [
        c.decode() for c in subject.vocabulary.contents if c.isalpha() and c.islower()
    ]
    word = "".join(random.Random(1).choices(subwords, k=5_000))
    merger = BpeMerger(subject.vocabulary, subject.lookahead)
    tokens = []
    for start in range(0, len(word), 100):
        tokens += merger.feed(word[start : start + 100], last=False)
        assert len(merger.held) < 2 * subject.lookahead + 100
    assert tokens + merger.feed("", last=True) == subject.ids(word)


def test_input_beyond_lookahead_does_not_change_tokens(subject):
    # Each merge has priority over the one to its left, so the last letter changes all earlier pairs.
    chained_vocabulary = make_toy_vocabulary(
        subject.vocabulary, [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    )
    lookahead = compute_lookahead_bytes(chained_vocabulary)
    assert lookahead == 4
    assert chained_vocabulary.merge(b"abcd")[0] != chained_vocabulary.merge(b"abcde")[0]
    merger = BpeMerger(chained_vocabulary, lookahead)
    for letters in itertools.product("abcde", repeat=7):
        streamed = [
            token for letter in letters for token in merger.feed(letter, last=False)
        ]
        assert streamed + merger.feed("", last=True) == chained_vocabulary.merge(
            "".join(letters).encode()
        )


def test_single_token_strings_exclude_unreachable_tokens(subject):
    single_token_strings = find_single_token_strings(
        make_toy_vocabulary(
            subject.vocabulary, [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c")]
        )
    )
    assert {"ab", "bc"} <= single_token_strings
    assert "abc" not in single_token_strings


def test_document_encoding_decoding_and_counting_match_reference(spark, subject):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    expected = [(n, t or "", subject.ids(t)) for n, t in EDGE_CASE_ROWS]
    encoded_df = bpe.encode(docs, subject.vocabulary, with_decoded=True)
    assert collect_sorted_tuples(encoded_df) == sort_rows(
        (n, len(ids), array("I", ids).tobytes(), subject.text(ids))
        for n, _, ids in expected
    )
    assert collect_sorted_tuples(
        bpe.decode(encoded_df, subject.vocabulary)
    ) == collect_sorted_tuples(encoded_df, "doc_id", "decoded")
    assert collect_sorted_tuples(count_tokens(docs, subject.vocabulary)) == sort_rows(
        (n, len(text.encode()), len(ids)) for n, text, ids in expected
    )


def test_readable_decoding_and_null_ids(spark, subject):
    rows = [(1, array("I", subject.ids("größe 😀")).tobytes()), (2, None)]
    tokens_df = create_df(spark, rows, "doc_id long, token_ids binary")
    decoded = dict(
        collect_sorted_tuples(bpe.decode(tokens_df, subject.vocabulary, readable=True))
    )
    assert (decoded[1].rstrip(), decoded[2]) == ("größe 😀", "")


def test_empty_input(spark, subject):
    assert bpe.encode(make_documents(spark, []), subject.vocabulary).isEmpty()
    assert count_tokens(make_documents(spark, []), subject.vocabulary).isEmpty()


def test_rejects_unsupported_tokenizer_options(tmp_path):
    config = json.loads(
        get_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary.read(tmp_path / "other.json")
