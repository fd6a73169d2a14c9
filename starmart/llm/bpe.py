"""BPE encoding and decoding of documents using streaming transducers with bounded lookahead.

Results match the `tokenizers` library with no added special tokens, truncation or padding. A
special token's string within a text is encoded as that token. Token IDs are stored as little-endian
unsigned 32-bit integers, the format that trainers read. No shuffle is required.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from starmart.llm.chunks import Columns, ChunkTransform, map_texts_stateful
from starmart.llm.corpus import select_texts
from starmart.llm.transducers import (
    Decoder,
    Encoder,
    iter_blocks,
    compute_lookahead_bytes,
)
from starmart.llm.vocabulary import Vocabulary

_ID_BYTES = 4


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenise each document and return its `doc_id`, `n_tokens` and `token_ids`.

    Null or empty text produces no tokens. `with_decoded` adds the same `decoded` column as
    `decode`, without a second round trip to the Python workers.
    """
    lookahead = compute_lookahead_bytes(vocabulary)

    def create_transform() -> ChunkTransform:
        encoder = Encoder(vocabulary, lookahead)
        decoder = Decoder(vocabulary)

        def encode_chunk(chunk: pa.RecordBatch) -> Columns:
            encoded = [
                _encode_text(encoder, text) for text in chunk["text"].to_pylist()
            ]
            columns = {
                "n_tokens": [len(ids) // _ID_BYTES for ids in encoded],
                "token_ids": encoded,
            }
            if with_decoded:
                columns["decoded"] = [_decode_ids(decoder, ids) for ids in encoded]
            return columns

        return encode_chunk

    schema = "n_tokens long, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts_stateful(select_texts(docs), create_transform, schema)


def decode(
    tokens: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Decode each row's `token_ids` and return its `doc_id` and `decoded` text.

    Null `token_ids` is treated as empty. Special tokens are included in the output, and invalid
    UTF-8 is replaced with U+FFFD. See `Decoder` for `readable`.
    """

    def create_transform() -> ChunkTransform:
        decoder = Decoder(vocabulary, readable)

        def decode_chunk(chunk: pa.RecordBatch) -> Columns:
            return {
                "decoded": [
                    _decode_ids(decoder, ids) for ids in chunk["text"].to_pylist()
                ]
            }

        return decode_chunk

    packed_ids = tokens.select("doc_id", coalesce("token_ids", lit(b"")).alias("text"))
    return map_texts_stateful(packed_ids, create_transform, "decoded string")


def _encode_text(encoder: Encoder, text: str) -> bytes:
    return b"".join(
        encoder.feed(block, is_last) for block, is_last in iter_blocks(text)
    )


def _decode_ids(decoder: Decoder, packed_ids: bytes) -> str:
    return "".join(
        decoder.feed(ids, is_last)
        for ids, is_last in iter_blocks(memoryview(packed_ids).cast("I"))
    )
