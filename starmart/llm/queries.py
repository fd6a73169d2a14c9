"""Predefined jobs, `(spark, data_dir) -> DataFrame`, that each produce a per-document report.

`data_dir` holds the Parquet tables `documents` (`doc_id`, `text`, `lang`), `labels` (`doc_id`,
`quality`, `toxic`) and `benchmark` (`item_id`, `text`). Tokenizer files come from `TOKENIZER_DIR`.
Reports contain digests instead of texts and tokens, so they are small and easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from starmart.jobs.inputs import table_path
from starmart.llm import bpe
from starmart.llm.corpus import is_held_out
from starmart.llm.decontamination import find_leaks
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.language import fit_language_model
from starmart.llm.near_dedup import find_near_duplicates
from starmart.llm.personal_data import PII_KINDS, find_personal_data
from starmart.llm.quality import resample_by_labels
from starmart.llm.substring_dedup import remove_duplicate_substrings
from starmart.llm.token_counts import count_tokens
from starmart.llm.toxicity import fit_toxicity_model
from starmart.llm.vocabulary import Vocabulary, read_tiktoken_tokens, get_tokenizer_path

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
TOXIC_SCORE = 0.7


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log importance weight and whether quality resampling keeps it."""
    labels = read_table(spark, data_dir, "labels")
    return resample_by_labels(read_table(spark, data_dir), labels).verdicts()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's well-formed PII, plus all detected spans."""
    pii = find_personal_data(read_table(spark, data_dir))
    seed_spans = F.filter("spans", lambda span: span.is_seed)

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(seed_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return pii.by_document().select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(_format_records(seed_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_records(col("spans"), "kind", "start", "end").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts of words removed as 50-word passages seen in earlier documents."""
    return remove_duplicate_substrings(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which member is kept."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop("row_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component (75% overlap of five-word shingles)."""
    return find_near_duplicates(read_table(spark, data_dir)).drop("row_key")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return encode_documents(read_table(spark, data_dir)).drop("token_ids")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Encode with `ENCODING_TOKENIZER`, adding digests of the token ids and decoded text."""
    vocabulary = Vocabulary.read(get_tokenizer_path(ENCODING_TOKENIZER))
    return bpe.encode(docs, vocabulary, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    vocabulary = Vocabulary.read(get_tokenizer_path(COUNTING_TOKENIZER))
    counts = count_tokens(read_table(spark, data_dir), vocabulary)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability, excluding the held-out third from training."""
    docs = read_table(spark, data_dir)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, listing matches as `item:start:end:edits`."""
    leaks = find_leaks(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.report().select(
        "doc_id",
        "contaminated",
        size("quotes").cast("long").alias("n_items"),
        _format_records(col("quotes"), "item_id", "start", "end", "edits").alias(
            "quotes"
        ),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, excluding the held-out third from training."""
    docs = read_table(spark, data_dir)
    model = fit_language_model(
        docs.filter(~is_held_out()),
        read_tiktoken_tokens(get_tokenizer_path(LANGUAGE_PIECES)),
    )
    held_out = is_held_out().alias("held_out")
    return model.predict(docs).select("doc_id", held_out, "lang_pred", "score")


def _format_records(records: Column, *fields: str) -> Column:
    """Format an array of structs as comma-separated records with colon-separated fields."""
    formatted = transform(
        records, lambda record: concat_ws(":", *(record[f] for f in fields))
    )
    return array_join(formatted, ",")
