"""Helpers for building small corpora in the operator tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "kept score label rank variant row_key row value name group node key count weight n_tokens "
    "n_bytes features start kind spans quotes log_weight noise"
).split()


def make_documents(spark: SparkSession, texts: list, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from texts or (doc_id, text) pairs, adding columns to test name collisions."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    docs = create_df(spark, rows, "doc_id long, text string").repartition(partitions)
    return docs.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def generate_text(
    seed: object, n_words: int, syllables: str = "ka lo mi ner sut pa ri den vo te"
) -> str:
    """Generate `n_words` words of one to four random syllables each."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Rows in the order of `tests.support.tuples`, for those without floats."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def brute_force_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
