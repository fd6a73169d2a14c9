"""Language identification with unigram models that marginalise over all segmentations.

All languages share one fixed public vocabulary of byte-level pieces and differ only in the piece
probabilities, which are fitted to labelled text by expectation maximisation (EM). A word's
likelihood is the sum over all of its segmentations, computed with the forward algorithm.

Text is lower-cased and split on whitespace, ASCII digits and ASCII punctuation, and each word is
prefixed with a space. Training shuffles word counts; prediction is a scan with no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.llm.chunks import Columns, map_texts, map_chunks, slice_by_weight
from starmart.llm.corpus import select_texts
from starmart.llm.lattice import Lattice, PieceTrie
from starmart.llm.words import WHITESPACE, TokenizedTexts, build_byte_classes
from starmart.session import materialize

UNDETERMINED = "und"

_LETTER_BYTE_CLASSES = build_byte_classes(
    WHITESPACE + (string.punctuation + string.digits).encode()
)
# Size budget for one lattice, measured as word bytes times the number of languages.
_LATTICE_CELLS = 1 << 19
_CHUNK_BYTES = 4 << 20
# Smoothing weights for the per-language estimate, cross-language mean and uniform distribution.
_OWN_SHARE = 0.99
_POOLED_SHARE = 0.009
_UNIFORM_SHARE = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model with log probabilities indexed by piece and language."""

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and `score`, the posterior under a uniform prior.

        Ties resolve to the alphabetically first language. Texts with no letters get `und` with
        score 0, as do all texts if the model has no languages.
        """
        schema = "lang_pred string, score double"
        return map_texts(select_texts(docs), self._classify, schema, _CHUNK_BYTES)

    def score_words(self, words: pa.Array) -> np.ndarray:
        """Return the log likelihood of each word in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        cell_counts = (pc.binary_length(words).to_numpy() + 1) * len(self.languages)
        for batch in slice_by_weight(cell_counts, _LATTICE_CELLS):
            lattice = Lattice(self.trie, words[batch])
            weights = self.log_probabilities.take(lattice.pieces, axis=0)
            scores[batch] = lattice.log_likelihoods(weights)
        return scores

    def _classify(self, chunk: pa.RecordBatch) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(chunk),
                "score": np.zeros(len(chunk)),
            }
        words = TokenizedTexts(pc.utf8_lower(chunk["text"]), _LETTER_BYTE_CLASSES)
        encoded = words.strings().dictionary_encode()
        row_ids = words.owners()
        word_ids = encoded.indices.to_numpy()
        word_scores = self.score_words(encoded.dictionary)
        by_language = np.ascontiguousarray(word_scores.T)
        totals = np.array(
            [
                np.bincount(row_ids, scores[word_ids], len(chunk))
                for scores in by_language
            ]
        )
        posterior = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        predictions = pa.array(self.languages).take(totals.argmax(axis=0))
        has_letter = pc.match_substring_regex(chunk["text"], r"\p{L}")
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, posterior, 0.0),
        }

    def expect_pieces(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Compute expected counts per (piece, language) cell from word counts (the E-step)."""
        expected_counts = np.zeros(self.log_probabilities.size)
        for chunk in chunks:
            lattice = Lattice(self.trie, chunk["text"])
            word_ids = lattice.word_of_segment[lattice.segments]
            language_ids = pc.index_in(
                chunk["lang"], pa.array(self.languages)
            ).to_numpy()
            cells = lattice.pieces * len(self.languages) + language_ids[word_ids]
            posteriors = lattice.edge_posteriors(self.log_probabilities.take(cells))
            np.add.at(
                expected_counts, cells, posteriors * chunk["n"].to_numpy()[word_ids]
            )
        nonzero_cells = np.flatnonzero(expected_counts)
        yield {"cell": nonzero_cells, "n": expected_counts[nonzero_cells]}


def fit_language_model(
    docs: DataFrame, pieces: list[bytes], iterations: int = 3, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on all words in the documents with a non-null `lang`.

    The model is sent to every task, so more than `max_languages` languages raises `ValueError`.
    """
    labelled = select_texts(docs, col("lang").cast("string")).filter(
        col("lang").isNotNull()
    )
    partial_counts = map_chunks(
        labelled, _count_words, "lang string, text string, n long", _CHUNK_BYTES
    )
    word_counts = materialize(
        partial_counts.groupBy("lang", "text").agg(F.sum("n").alias("n")), "words"
    )
    language_rows = (
        word_counts.select("lang").distinct().orderBy("lang").take(max_languages + 1)
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    trie = PieceTrie(pieces)
    uniform = np.full(
        (len(trie.pieces), len(language_rows)), -np.log(len(trie.pieces)), np.float32
    )
    model = LanguageModel(trie, [row.lang for row in language_rows], uniform)
    for _ in range(iterations if language_rows else 0):
        model = _run_em_iteration(model, word_counts)
    return model


def _run_em_iteration(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration, collecting at most one row per model cell to the driver."""
    partial_counts = map_chunks(
        word_counts, model.expect_pieces, "cell long, n double", _LATTICE_CELLS // 4
    )
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    probs = counts / counts.sum(axis=0)
    pooled_probs = probs.mean(axis=1, keepdims=True)
    smoothed_probs = (
        _OWN_SHARE * probs + _POOLED_SHARE * pooled_probs + _UNIFORM_SHARE / len(probs)
    )
    return replace(model, log_probabilities=np.log(smoothed_probs).astype(np.float32))


def _count_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in chunks:
        for lang in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
            tokens = TokenizedTexts(
                pc.utf8_lower(texts), _LETTER_BYTE_CLASSES
            ).strings()
            words, counts = tokens.value_counts().flatten()
            yield {"lang": pa.repeat(lang, len(words)), "text": words, "n": counts}
