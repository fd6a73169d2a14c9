"""Tests for streaming crash recovery, restarts and late data. All rows are synthetic."""

import os
import uuid
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.functions import input_file_name

from starmart.schema import INSURERS, MEMBERS, PLANS
from starmart.sources.delimited import LINE_SCHEMA, UTF_8, parse_headers
from starmart.sources.layouts import BALANCES, CATALOGUE, MEMBER_COUNTS
from starmart.streaming import figures, loads
from starmart.streaming.replay import replay
from starmart.streaming.runner import StreamSettings, read_parquet_stream, start
from starmart.warehouse.loads import Load, upsert
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import Table
from tests.support import (
    LOADED_AT,
    create_arrow_table,
    create_df,
    collect_sorted_tuples,
)


@dataclass
class StreamHarness:
    """Runs a streaming job with an input directory and checkpoint shared across runs."""

    spark: SparkSession
    folder: Path
    warehouse: Warehouse

    def run(self, job, schema, rows, **job_kwargs):
        input_dir = self.folder / "inbox"
        input_dir.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                create_arrow_table(rows, schema),
                input_dir / f"{uuid.uuid4().hex}.parquet",
            )
        settings = StreamSettings(str(self.folder / "checkpoint"))
        stream_df = read_parquet_stream(self.spark, str(input_dir), schema)
        query = job(stream_df, settings, self.warehouse, **job_kwargs)
        query.awaitTermination()
        return query

    def crash_after_commit(self, job, schema, rows, **job_kwargs):
        """Fail between the table commit and the checkpoint commit, so Spark replays the batch."""
        original_commit = Table.commit

        def commit_then_fail(*args, **kwargs):
            original_commit(*args, **kwargs)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Table, "commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.run(job, schema, rows, **job_kwargs)


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    warehouse.create_tables()
    insurers_df = create_df(spark, [("084217",), ("000002",)], "registro_ans string")
    upsert(warehouse.table(INSURERS), insurers_df, Load(LOADED_AT))
    return StreamHarness(spark, tmp_path, warehouse)


def make_member_row(month, insurer, member_count):
    return {
        "id_cmpt_movel": month,
        "cd_operadora": insurer,
        "qt_beneficiario_ativo": member_count,
    }


def make_ledger_row(day, insurer, description, amount):
    return {
        "data": day,
        "reg_ans": insurer,
        "descricao": description,
        "vl_saldo_final": amount,
    }


def make_plan_row(row_no, code, name):
    return {
        "row_no": row_no,
        "registro_operadora": "2",
        "cd_plano": code,
        "nm_plano": name,
    }


def test_batch_replay_is_idempotent_and_preserves_source_duplicates(feed):
    job_args = (loads.append_members, MEMBER_COUNTS.raw_schema)
    row = make_member_row("2026-01", "2", "5")
    feed.crash_after_commit(
        *job_args, [row, row, make_member_row("2026-01", "404", "1")]
    )
    feed.run(*job_args, [row])

    table = feed.warehouse.table(MEMBERS)
    assert collect_sorted_tuples(table.read(), "qtd_beneficiarios") == [(5,)] * 3
    assert table.read().select("sk_beneficiarios").distinct().count() == 3
    assert collect_sorted_tuples(table.quarantined(), "reason") == [
        ("unknown_insurer",)
    ]


def test_reads_new_file_with_old_modification_time(feed):
    job_args = (loads.append_members, MEMBER_COUNTS.raw_schema)
    feed.run(*job_args, [make_member_row("2026-01", "2", "5")])
    archived_path = feed.folder / "inbox" / "archived.parquet"
    pq.write_table(
        create_arrow_table(
            [make_member_row("2020-01", "2", "6")], MEMBER_COUNTS.raw_schema
        ),
        archived_path,
    )
    os.utime(archived_path, (0, 0))
    feed.run(*job_args, [])
    assert collect_sorted_tuples(
        feed.warehouse.star().members, "qtd_beneficiarios"
    ) == [(5,), (6,)]


@pytest.mark.parametrize(
    ("files", "subfolder", "max_bytes", "later_batches"),
    [(1, "", 10**9, 2), (6, "", 10**9, 2), (6, "/2026/01", 10**9, 2), (6, "", 1, 5)],
)
def test_replay_restarts_once_and_copies_only_single_file_tables(
    spark, tmp_path, files, subfolder, max_bytes, later_batches
):
    table_path, runs = str(tmp_path / "table"), []
    spark.range(60, numPartitions=files).write.parquet(table_path + subfolder)

    def record_batches(stream_df, settings):
        runs.append([])
        flagged_df = stream_df.withColumn(
            "in_place", input_file_name().contains(table_path)
        )
        return start(
            flagged_df,
            lambda batch_df, context: runs[-1].append(collect_sorted_tuples(batch_df)),
            settings,
        )

    replay(
        spark,
        table_path,
        spark.range(0).schema,
        record_batches,
        max_batch_bytes=max_bytes,
    )
    assert [len(batches) for batches in runs] == [1, later_batches]
    processed_rows = sorted(
        row for batches in runs for batch in batches for row in batch
    )
    assert processed_rows == [(n, files > 1) for n in range(60)]


def test_late_rows_update_market_share(feed):
    job_args = (figures.track_market_share, MEMBER_COUNTS.raw_schema)
    on_time_rows = [
        make_member_row("2020-01", "84217", "1"),
        make_member_row("2026-12", "2", "9"),
    ]
    feed.crash_after_commit(*job_args, on_time_rows)
    feed.run(
        *job_args,
        [make_member_row("2020-01", "2", "3"), make_member_row("2020-01", "404", "50")],
    )
    assert collect_sorted_tuples(
        feed.warehouse.table(figures.LIVE_MARKET_SHARE).read()
    ) == [
        (date(2020, 1, 1), None, 2, 4, 1, 25),
        (date(2026, 12, 1), None, 1, 9, 0, 0),
    ]


def test_new_checkpoint_resets_market_share_totals(feed):
    job_args = (figures.track_market_share, MEMBER_COUNTS.raw_schema)
    feed.run(*job_args, [make_member_row("2026-01", "2", "1")])
    (feed.folder / "again").mkdir()
    new_feed = replace(feed, folder=feed.folder / "again")
    new_feed.run(*job_args, [make_member_row("2026-01", "2", "5")])
    new_feed.crash_after_commit(*job_args, [make_member_row("2026-01", "2", "2")])
    new_feed.run(*job_args, [])
    assert collect_sorted_tuples(
        feed.warehouse.table(figures.LIVE_MARKET_SHARE).read(), "total_vidas"
    ) == [(7,)]


def test_state_store_defaults_to_rocksdb_and_leaves_session_conf_unset(feed):
    query = feed.run(
        loads.upsert_plans, CATALOGUE.raw_schema, [make_plan_row(1, "A", "first")]
    )
    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert (
        feed.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def test_loss_ratio_table_is_updated_after_every_batch(feed):
    def collect_loss_ratios():
        loss_ratio_df = feed.warehouse.table(figures.LIVE_LOSS_RATIO).read()
        return collect_sorted_tuples(
            loss_ratio_df,
            "trimestre_ref",
            "registro_ans",
            "sinistralidade_pct",
            "flag_saudavel",
        )

    job_args = (figures.track_loss_ratio, BALANCES.raw_schema)
    statements = [("2025-01-01", "2"), ("2025-01-01", "84217"), ("2025-04-01", "2")]
    feed.run(
        *job_args,
        [make_ledger_row(day, insurer, "Prêmio", "100") for day, insurer in statements],
    )
    unchanged_rows = [("1T2025", "084217", 0, 1), ("2T2025", "000002", 0, 1)]
    assert collect_loss_ratios() == [("1T2025", "000002", 0, 1), *unchanged_rows]

    feed.crash_after_commit(
        *job_args, [make_ledger_row("31/03/2025", "2", "Exame", "95")]
    )
    feed.run(*job_args, [])
    assert collect_loss_ratios() == [("1T2025", "000002", 95, 0), *unchanged_rows]


def test_late_or_invalid_rows_do_not_overwrite_latest_plan_version(feed):
    def collect_by_plan_code(column):
        return dict(
            collect_sorted_tuples(
                feed.warehouse.table(PLANS).read(), "cd_produto", column
            )
        )

    job_args = (loads.upsert_plans, CATALOGUE.raw_schema)
    feed.crash_after_commit(
        *job_args, [make_plan_row(5, "A", "fifth"), make_plan_row(6, "B", "sixth")]
    )
    surrogate_keys = collect_by_plan_code("sk_produto")
    feed.run(
        *job_args,
        [
            make_plan_row(1, "A", "first"),
            make_plan_row(9, "A", "x" * 301),
            make_plan_row(7, "B", None),
        ],
    )
    assert collect_by_plan_code("nome_plano") == {"A": "fifth", "B": None}
    assert collect_by_plan_code("sk_produto") == surrogate_keys


def test_keeps_latest_delivery_per_month_regardless_of_arrival_order(spark, feed):
    def make_line_row(delivery_month, line_no, text):
        delivered_at = datetime(2026, delivery_month, 1, tzinfo=UTC)
        return (
            f"{delivery_month}.csv",
            MEMBER_COUNTS.name,
            UTF_8,
            delivered_at,
            line_no,
            text.encode(),
        )

    header = "id_cmpt_movel;qt_beneficiario_ativo;cd_operadora;cd_plano;sg_uf"
    headers = parse_headers(
        create_df(
            spark,
            [make_line_row(month, 1, header) for month in (8, 9, 10)],
            LINE_SCHEMA,
        )
    )
    job_args = (loads.replace_months, LINE_SCHEMA)
    job_kwargs = {"find_headers": lambda: headers}
    feed.run(
        *job_args,
        [make_line_row(9, 2, "2026-01;91;2;;"), make_line_row(8, 2, "2026-02;81;2;;")],
        **job_kwargs,
    )
    remaining_september_rows = [
        make_line_row(9, 3, "2026-01;92;2;;"),
        make_line_row(9, 4, "2026-02;93;2;;"),
    ]
    feed.crash_after_commit(*job_args, remaining_september_rows, **job_kwargs)
    feed.run(
        *job_args,
        [
            make_line_row(8, 3, "2026-01;82;2;;"),
            make_line_row(10, 2, "2026-01;101;404;;"),
        ],
        **job_kwargs,
    )

    members_df = feed.warehouse.star().members.selectExpr(
        "month(sk_data)", "qtd_beneficiarios"
    )
    assert collect_sorted_tuples(members_df) == [(1, 91), (1, 92), (2, 93)]
