"""Test the built-in jobs and the pipeline on the sample corpus and on synthetic test cases."""

import hashlib
import re
import struct

import pytest
from pyspark.sql.functions import avg, col, expr, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import definitions, queries
from starmart.llm.__main__ import main
from starmart.llm.corpus import is_held_out
from starmart.llm.vocabulary import get_tokenizer_path
from starmart.session import materialize
from tests.llm.support import make_documents, replace_random_words, generate_text
from tests.llm.test_personal_data import REFERENCE_FORMATS, brute_force_seeds
from tests.llm.test_quality import generate_low_quality_text
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    get_sample_data_dir,
    collect_sorted_tuples,
)


@pytest.fixture
def sample():
    return get_sample_data_dir("sf0.01")


def write_data_folder(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.exact_duplicates, definitions.EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
        (queries.repeated_passages, definitions.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact", "near", "passages"],
)
def test_deduplication_matches_reference_sql(spark, sample, no_broadcast, job, sql):
    assert_same_rows(job(spark, sample), run_sql(sql, sample))


def test_personal_data_report_has_expected_counts_and_hashes(spark, sample):
    texts = dict(
        collect_sorted_tuples(queries.read_table(spark, sample), "doc_id", "text")
    )
    report = collect_sorted_tuples(queries.personal_data(spark, sample))
    assert [doc_id for doc_id, *_ in report] == list(texts)
    for doc_id, *counts, digest, spans in report:
        seeds = brute_force_seeds(texts[doc_id])
        serialized_seeds = [":".join(map(str, seed)) for seed in seeds]
        assert counts == [
            sum(seed[0] == kind for seed in seeds) for kind in REFERENCE_FORMATS
        ]
        assert digest == sha256(",".join(serialized_seeds).encode())
        assert set(serialized_seeds) <= set(spans.split(","))


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample):
    def read_normalized_texts(table, id_column):
        rows = collect_sorted_tuples(
            queries.read_table(spark, sample, table), id_column, "text"
        )
        return {
            row_id: " ".join(re.findall(r"\w+", text.lower())) for row_id, text in rows
        }

    items = read_normalized_texts("benchmark", "item_id").values()
    texts = read_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, sample), "doc_id", "contaminated"
        )
        == expected
    )


def test_cli_token_reports_match_reference_tokenizer(spark, tmp_path):
    def run_report(job, tokenizer_name):
        main([job, "--data", data_dir, "--output", str(tmp_path / job)], spark)
        reference = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
        ids = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        return (
            [
                row[1:]
                for row in collect_sorted_tuples(
                    spark.read.parquet(str(tmp_path / job))
                )
            ],
            reference,
            ids,
        )

    texts = [None, "Größe", " a" * 1_024, " a" * 1_025]
    data_dir = write_data_folder(tmp_path, documents=make_documents(spark, texts))
    rows, reference, expected_ids = run_report(
        "bpe_round_trip", queries.ENCODING_TOKENIZER
    )
    assert rows == [
        (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(reference.decode(ids).encode()),
        )
        for ids in expected_ids
    ]
    rows, _, expected_ids = run_report("token_counts", queries.COUNTING_TOKENIZER)
    assert rows == list(
        zip([0, 7, 2_048, 2_050], map(len, expected_ids), [False, False, False, True])
    )


def test_language_detection_accuracy_on_held_out_documents(spark, sample):
    predictions_df = queries.languages(spark, sample).join(
        queries.read_table(spark, sample), "doc_id"
    )
    assert (
        fraction_matching(predictions_df.filter("held_out"), "lang = lang_pred") > 0.98
    )


def test_held_out_labels_are_predicted_without_leakage(spark, sample, tmp_path):
    docs, labels_df = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    corrupted_labels = {
        "toxic": when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic")),
        "quality": when(~is_held_out(), col("quality")),
    }
    data_dir = write_data_folder(
        tmp_path, documents=docs, labels=labels_df.withColumns(corrupted_labels)
    )
    ground_truth_df = labels_df.filter(is_held_out())
    toxicity_df = queries.toxicity_scores(spark, data_dir).join(
        ground_truth_df, "doc_id"
    )
    assert fraction_matching(toxicity_df, "predicted = toxic") > 0.93
    quality_df = queries.quality_resampling(spark, data_dir).join(
        ground_truth_df, "doc_id"
    )
    assert fraction_matching(quality_df, "kept = (quality = 1)") > 0.95


def test_each_stage_removes_expected_rows_and_preserves_columns(spark, tmp_path):
    benchmark_item = generate_text("item", 30)
    clean_rows = [(n, generate_text(n, 200)) for n in range(100)] + [
        (None, generate_text("no id", 200))
    ]
    removed_by_stage = {
        "quality": [(n, generate_low_quality_text(n)) for n in range(100, 130)]
        + [(130, None), (131, "")],
        "exact_dedup": [clean_rows[0], (200, clean_rows[1][1].replace(" ", "\n"))],
        "near_dedup": [
            (300, replace_random_words(clean_rows[2][1], 0, 2)),
            (301, replace_random_words(clean_rows[2][1], 1, 2)),
        ],
        "decontamination": [(400, f"{generate_text(400, 200)} {benchmark_item}")],
    }
    labels = [(n, int(n < 100)) for n in range(1, 130, 2)]
    data_dir = write_data_folder(
        tmp_path,
        labels=create_df(spark, labels, "doc_id long, quality int"),
        benchmark=create_df(spark, [(1, benchmark_item)], "item_id long, text string"),
    )

    def build_remaining_corpus():
        rows = clean_rows + [
            row for stage_rows in removed_by_stage.values() for row in stage_rows
        ]
        return make_documents(spark, rows).withColumn("lang", lit(None).cast("string"))

    *filters, (_, encode) = corpus_pipeline.STAGES
    docs = build_remaining_corpus()
    for name, stage in filters:
        docs = materialize(stage(spark, docs, data_dir), name)
        del removed_by_stage[name]
        assert docs.columns == build_remaining_corpus().columns
        assert collect_sorted_tuples(docs) == collect_sorted_tuples(
            build_remaining_corpus()
        ), name
    encoded_df = encode(spark, docs, data_dir)
    assert collect_sorted_tuples(
        encoded_df.filter("n_tokens > 0"), "doc_id"
    ) == collect_sorted_tuples(docs, "doc_id")


def test_pipeline_runs_on_empty_tables(spark, sample, tmp_path):
    names = ("documents", "labels", "benchmark")
    tables = {name: queries.read_table(spark, sample, name).limit(0) for name in names}
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path, **tables)).isEmpty()
