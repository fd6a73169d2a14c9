"""Dense features for toxicity scoring, and the lexicons used to compute them."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.chunks import Columns
from starmart.llm.words import TokenizedTexts, build_interval_mask

# Common English insults and profanity. Other words and languages are learned from labels.
SEED_INSULTS = (
    "asshole bastard bitch crap disgusting dumb fool fuck fucking garbage idiot idiots imbecile "
    "jerk loser losers moron morons pathetic scum shit stupid trash ugly worthless"
).split()
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u ur "
    "du dich dir dein deine euch "
    "tu toi ton tes vous votre "
    "tú tus usted ustedes vosotros"
).split()
# Leetspeak characters and the letters they represent.
LEET_SUBSTITUTIONS = ("0134578@$!", "oieastbasi")

FEATURES = (
    "offensive_density",
    "offensive_count",
    "seed_density",
    "sure_density",
    "likely_density",
    "stem_density",
    "second_person_density",
    "addressed_share",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)

_PUNCTUATION = string.punctuation + "¡¿«»“”‘’„…"
_STEM_LENGTHS = (4, 5, 6, 7)
_STEM_MARKER = "*"
_CONTEXT_WINDOW_WORDS = 4
# Smoothing term for density denominators, so one word in a very short text is not an outlier.
_PRIOR_WORDS = 10
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*]+\pL|\pL[._-]\pL[._-]\pL"
_DEOBFUSCATION_TABLE = str.maketrans(*LEET_SUBSTITUTIONS, "._-")


@dataclass(frozen=True)
class Lexicon:
    """Learned indicators of toxicity: high-confidence words, likely words and stems (prefixes)."""

    sure: list[str]
    likely: list[str]
    stems: list[str]

    @classmethod
    def select(
        cls, terms: np.ndarray, doc_counts: np.ndarray, totals: np.ndarray
    ) -> "Lexicon":
        """Select terms by their clean and toxic document counts, given the class `totals`.

        Lift is how many times more likely the term is in a toxic document than in a clean one.
        The log-likelihood ratio (LLR) tests against the term being independent of the label.
        """
        clean, toxic = doc_counts.T
        priors = (totals + 1) / (totals.sum() + 2)
        lift = (toxic / priors[1]) / (np.maximum(clean, 0.1) / priors[0])
        expected = np.maximum(doc_counts.sum(axis=1, keepdims=True), 1) * priors
        llr = (doc_counts * np.log(np.maximum(doc_counts, 1) / expected)).sum(axis=1)
        is_stem = np.array([term.endswith(_STEM_MARKER) for term in terms], bool)
        return cls(
            sure=terms[~is_stem & (lift >= 40) & (llr >= 10)].tolist(),
            likely=terms[~is_stem & (lift >= 8) & (llr >= 6)].tolist(),
            stems=[term[:-1] for term in terms[is_stem & (lift >= 16) & (llr >= 8)]],
        )

    def measure(self, chunk: pa.RecordBatch) -> Columns:
        """Compute `FEATURES` for each text. All features are 0 for an empty text."""
        words = _UniqueWordIndex(chunk["text"])
        is_seed = words.among(SEED_INSULTS)
        is_sure = words.among(self.sure)
        stems = pa.array(self.stems, pa.large_string())
        has_stem = np.any(
            [np.asarray(pc.is_in(stem, stems)) for stem in words.stems()], axis=0
        )
        is_second_person = words.among(SECOND_PERSON)
        offensive_counts = words.total(is_seed | is_sure)
        smoothed_counts = words.counts + _PRIOR_WORDS
        char_counts = np.maximum(words.total(pc.utf8_length(words.spelled)), 1)

        def compute_char_rate(pattern: str) -> np.ndarray:
            return (
                words.total(pc.count_substring_regex(words.spelled, pattern))
                / char_counts
            )

        return {
            "offensive_density": offensive_counts / smoothed_counts,
            "offensive_count": offensive_counts,
            "seed_density": words.total(is_seed) / smoothed_counts,
            "sure_density": words.total(is_sure) / smoothed_counts,
            "likely_density": words.total(words.among(self.likely)) / smoothed_counts,
            "stem_density": words.total(has_stem) / smoothed_counts,
            "second_person_density": words.total(is_second_person) / smoothed_counts,
            "addressed_share": words.near(is_seed | is_sure, is_second_person)
            / np.maximum(offensive_counts, 1),
            "capital_rate": compute_char_rate(r"\p{Lu}"),
            "punctuation_rate": compute_char_rate(r"[\pP\pS]"),
            "exclamation_rate": words.total(pc.count_substring(words.spelled, "!"))
            / smoothed_counts,
            "obfuscation_rate": words.total(words.obfuscated) / smoothed_counts,
            "log_words": np.log1p(words.counts),
        }


def count_terms(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield document frequencies per `cell` for words and stems. Stems are suffixed with `*`."""
    for chunk in chunks:
        words = _UniqueWordIndex(chunk["text"])
        doc_words = pa.table({"row": words.owners, "number": words.numbers})
        doc_words = doc_words.group_by(["row", "number"], use_threads=False).aggregate(
            []
        )
        doc_words = doc_words.append_column(
            "cell", chunk["cell"].take(doc_words["row"])
        )
        marker, separator = (
            pa.scalar(text, pa.large_string()) for text in (_STEM_MARKER, "")
        )
        stems = [
            pc.binary_join_element_wise(stem, marker, separator)
            for stem in words.stems()
        ]
        for terms in [words.plain, *stems]:
            doc_terms = doc_words.append_column("term", terms.take(doc_words["number"]))
            grouped = doc_terms.drop_null().group_by(
                ["term", "cell"], use_threads=False
            )
            doc_counts = grouped.aggregate([("row", "count_distinct")])
            for batch in doc_counts.to_batches():
                yield dict(zip(["term", "cell", "n"], batch.columns, strict=True))


class _UniqueWordIndex:
    """Dictionary-encoded words of a chunk, so each distinct word is processed only once."""

    def __init__(self, texts: pa.Array) -> None:
        words = TokenizedTexts(texts)
        encoded = words.strings().dictionary_encode()
        self.spelled = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.owners = words.owners()
        self.counts = words.counts
        self._bounds = words.bounds
        normalized = pc.utf8_lower(pc.utf8_trim(self.spelled, _PUNCTUATION))
        self.obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
        deobfuscated = [
            word.translate(_DEOBFUSCATION_TABLE)
            for word in normalized.filter(self.obfuscated).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            normalized, self.obfuscated, pa.array(deobfuscated, normalized.type)
        )

    def stems(self) -> list[pa.Array]:
        """Return the distinct words' prefixes for each stem length, with null for shorter words."""
        lengths = pc.utf8_length(self.plain).to_numpy()
        return [
            pc.if_else(lengths >= n, pc.utf8_slice_codeunits(self.plain, 0, n), None)
            for n in _STEM_LENGTHS
        ]

    def among(self, words: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(self.plain, pa.array(words, pa.large_string())))

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `values`, given per distinct word, over the words of each text."""
        prefix_sums = np.append(0, np.cumsum(np.asarray(values).take(self.numbers)))
        return np.diff(prefix_sums[self._bounds]).astype(float)

    def near(self, is_target: np.ndarray, is_cue: np.ndarray) -> np.ndarray:
        """Count the target words in each text that are within the context window of a cue word."""
        cue_positions = np.flatnonzero(is_cue[self.numbers])
        text_indices = self.owners[cue_positions]
        starts = np.maximum(
            cue_positions - _CONTEXT_WINDOW_WORDS, self._bounds[text_indices]
        )
        ends = np.minimum(
            cue_positions + _CONTEXT_WINDOW_WORDS + 1, self._bounds[text_indices + 1]
        )
        is_match = (
            build_interval_mask(starts, ends, len(self.numbers))
            & is_target[self.numbers]
        )
        return np.bincount(self.owners[is_match], minlength=len(self.counts))
