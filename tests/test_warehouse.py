"""Tests for warehouse loads: stable keys, partition isolation and atomicity, on synthetic data."""

import json
import shutil
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from starmart.errors import BatchRejectedError, ConcurrentWriteError, TableNotFoundError
from starmart.functions.dates import quarter_tag
from starmart.jobs.inputs import adopt_snapshot
from starmart.plans.finance import loss_ratio
from starmart.plans.lookups import get_insurer_facts
from starmart.plans.market import market_share
from starmart.schema import ALL_TABLES, INSURERS, LEDGER, MEMBERS, SOURCED_TABLES
from starmart.star import Star
from starmart.warehouse import loads
from starmart.warehouse.loads import Load
from starmart.warehouse.maintenance import (
    compact,
    ingest_external_files,
    find_unreferenced_files,
)
from starmart.warehouse.table import BatchId
from starmart.warehouse.views import run_saved_views, save_views
from tests.support import (
    LOADED_AT,
    final_plan,
    create_df,
    create_star,
    collect_sorted_tuples,
)

FIRST = Load(LOADED_AT)
SECOND = Load(LOADED_AT + timedelta(days=31))
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def insurers(spark, *rows):
    return create_df(
        spark, list(rows), "registro_ans string, nome_fantasia string, uf string"
    )


def members(spark, *rows):
    return create_df(spark, list(rows), "sk_data date, sk_operadora long, sexo string")


def create_multi_month_members_df(spark, num_rows, num_partitions=12):
    """Create member rows for four months and 500 insurers, with all months in every partition."""
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "add_months(DATE '2026-01-01', id % 4) AS sk_data",
        "pmod(xxhash64(id), 500) AS sk_operadora",
    )


@pytest.fixture
def dimension(spark, warehouse):
    table = warehouse.table(INSURERS).create()
    loads.upsert(
        table, insurers(spark, ("1", "Alfa", "CE"), ("2", "Beta", "SP")), FIRST
    )
    return table


@pytest.fixture
def fact(spark, warehouse):
    table = warehouse.table(MEMBERS).create()
    loads.replace_periods(
        table, members(spark, (JANUARY, 1, "F"), (FEBRUARY, 1, "F")), FIRST
    )
    return table


def test_create_table_applies_schema_and_is_idempotent(warehouse, dimension):
    with pytest.raises(TableNotFoundError):
        warehouse.table(LEDGER).read()
    assert warehouse.table(LEDGER).create().read().schema == LEDGER.struct
    assert warehouse.table(INSURERS).create().read().count() == 2


def test_upsert_overwrites_with_nulls_and_preserves_omitted_rows_and_columns(
    spark, dimension
):
    original_rows = collect_sorted_tuples(
        dimension.read(), "registro_ans", "sk_operadora", "dt_carga"
    )
    batch_df = insurers(spark, ("1", None, None), ("3", "Gama", None)).drop("uf")
    assert loads.upsert(dimension, batch_df, SECOND) == 2

    assert collect_sorted_tuples(
        dimension.read(), "registro_ans", "nome_fantasia", "uf"
    ) == [
        ("1", None, "CE"),
        ("2", "Beta", "SP"),
        ("3", "Gama", None),
    ]
    *existing_rows, new_row = collect_sorted_tuples(
        dimension.read(), "registro_ans", "sk_operadora", "dt_carga"
    )
    assert existing_rows == original_rows
    assert all(
        new_row[1] > key and new_row[2] > loaded_at
        for _, key, loaded_at in existing_rows
    )


def test_upsert_is_idempotent(spark, dimension):
    batch_df = insurers(spark, ("2", "Beta Nova", "RJ"), ("3", "Gama", "BA"))
    loads.upsert(dimension, batch_df, FIRST)
    after_first_load = collect_sorted_tuples(dimension.read())
    loads.upsert(dimension, batch_df.repartition(3), SECOND)
    loads.insert_if_absent(dimension, batch_df.union(batch_df), SECOND)
    assert collect_sorted_tuples(dimension.read()) == after_first_load


@pytest.mark.parametrize(
    ("rows", "faults"),
    [
        ([("3", "a", None), ("3", "b", None), ("1", "c", None)], (3, 1, 0)),
        ([("3", "a", "too long"), (None, "b", None), ("1", "c", None)], (3, 0, 2)),
    ],
)
def test_rejected_batch_leaves_no_files(spark, warehouse, dimension, rows, faults):
    paths_before = sorted(Path(warehouse.root).rglob("*"))
    with pytest.raises(BatchRejectedError) as exc_info:
        loads.upsert(dimension, insurers(spark, *rows), SECOND)
    assert (
        exc_info.value.rows,
        exc_info.value.repeated_keys,
        exc_info.value.unfit_rows,
    ) == faults
    assert sorted(Path(warehouse.root).rglob("*")) == paths_before


def test_empty_batch_commits_nothing(spark, dimension, fact):
    versions = dimension.version, fact.version
    assert loads.upsert(dimension, insurers(spark), SECOND) == 0
    assert loads.replace_periods(fact, members(spark), SECOND).rows == 0
    assert (dimension.version, fact.version) == versions


def test_replace_periods_preserves_files_of_other_months(spark, fact):
    before_df = fact.read()
    loads.replace_periods(
        fact, members(spark, (FEBRUARY, 2, "M"), (FEBRUARY, 2, "M")), SECOND
    )

    assert collect_sorted_tuples(fact.read(), "sk_data", "sk_operadora") == [
        (JANUARY, 1),
        *[(FEBRUARY, 2)] * 2,
    ]
    retained_files = set(before_df.inputFiles()) & set(fact.read().inputFiles())
    assert retained_files == {
        path for path in before_df.inputFiles() if "2026-01-01" in path
    }
    old_keys = {key for (key,) in collect_sorted_tuples(before_df, "sk_beneficiarios")}
    new_keys = {
        key for (key,) in collect_sorted_tuples(fact.read(), "sk_beneficiarios")
    } - old_keys
    assert len(new_keys) == 2
    assert min(new_keys) > max(old_keys)


def test_invalid_rows_are_quarantined_without_overwriting_data(spark, fact):
    before = collect_sorted_tuples(fact.read())
    invalid_df = members(
        spark, (JANUARY, 2, "FM"), (date(2027, 1, 1), 2, "F"), (JANUARY, None, "F")
    )
    report = loads.replace_periods(fact, invalid_df, SECOND)

    assert collect_sorted_tuples(fact.read()) == before
    assert report.quarantined == {
        "missing_value": 1,
        "oversized": 1,
        "outside_calendar": 1,
    }
    records = dict(collect_sorted_tuples(fact.quarantined(), "reason", "record"))
    assert json.loads(records["oversized: sexo"])["sexo"] == "FM"


def test_failed_write_is_not_visible_to_readers(spark, warehouse, fact):
    before = collect_sorted_tuples(fact.read())
    insurer_key = when(col("id") == 999, raise_error("disk full")).otherwise(col("id"))
    failing_df = (
        spark.range(1_000)
        .select(lit(JANUARY), insurer_key)
        .toDF("sk_data", "sk_operadora")
    )
    with pytest.raises(PySparkException, match="disk full"):
        loads.replace_periods(fact, failing_df, SECOND)
    assert collect_sorted_tuples(warehouse.table(MEMBERS).read()) == before


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise OSError("executor lost")

    df = spark.range(1_000, numPartitions=4).selectExpr(
        "DATE '2026-01-01' AS sk_data",
        "id AS sk_operadora",
        "if(id % 10 = 0, 'FM', 'F') AS sexo",
    )
    table = warehouse.table(MEMBERS).create()
    report = loads.append(table, df.mapInArrow(fail_on_first_attempt, df.schema), FIRST)
    assert (report.rows, report.quarantined) == (900, {"oversized": 100})
    assert collect_sorted_tuples(table.read(), "sk_operadora") == [
        (n,) for n in range(1_000) if n % 10
    ]

    loads.append(table, df, SECOND)
    assert len(set(collect_sorted_tuples(table.read(), "sk_beneficiarios"))) == 1_800


def test_append_skips_already_loaded_batch_id(spark, warehouse, fact):
    context = replace(SECOND, batch_id=BatchId("feed", "7"))
    batch_df = members(spark, (JANUARY, 2, "F"))
    assert loads.append(fact, batch_df, context).rows == 1
    assert loads.append(warehouse.table(MEMBERS), batch_df, context).already_loaded
    assert warehouse.table(MEMBERS).read().count() == 3


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, warehouse, fact):
    stale_table = warehouse.table(MEMBERS)
    loads.append(fact, members(spark, (JANUARY, 2, "F")), SECOND)
    with pytest.raises(ConcurrentWriteError):
        loads.append(stale_table, members(spark, (JANUARY, 3, "F")), SECOND)
    assert collect_sorted_tuples(warehouse.table(MEMBERS).read(), "sk_operadora") == [
        (1,),
        (1,),
        (2,),
    ]


def test_omitted_columns_use_default_values(spark, warehouse):
    schema = "sk_data date, sk_operadora int, vl_saldo_final decimal(38,2)"
    batch_df = create_df(
        spark, [(JANUARY, 1, Decimal("1.50")), (JANUARY, 1, Decimal(10**16))], schema
    )
    ledger = warehouse.table(LEDGER).create()
    assert loads.append(ledger, batch_df, FIRST).quarantined == {"oversized": 1}
    (row,) = ledger.read().toArrow().to_pylist()
    assert row.pop("sk_financeiro") > 0
    assert {name: value for name, value in row.items() if value is not None} == {
        "sk_data": JANUARY,
        "sk_operadora": 1,
        "vl_saldo_inicial": 0,
        "vl_saldo_final": Decimal("1.50"),
        "dt_carga": LOADED_AT,
    }


def test_update_rewrites_only_affected_periods(fact):
    original_folders = dict(fact.folders.by_period)
    in_february = col("sk_data") == FEBRUARY
    loads.update_where(fact, in_february & (col("sexo") == "F"), {"sexo": lit("M")})
    assert collect_sorted_tuples(fact.read(), "sk_data", "sexo") == [
        (JANUARY, "F"),
        (FEBRUARY, "M"),
    ]
    assert [
        p for path, p in original_folders.items() if path in fact.folders.by_period
    ] == ["2026-01-01"]

    version = fact.version
    loads.update_where(fact, in_february & (col("sexo") == "F"), {"sexo": lit("M")})
    assert fact.version == version


@pytest.mark.parametrize("spec", [MEMBERS, LEDGER], ids=lambda spec: spec.name)
def test_compaction_merges_and_sorts_fragmented_periods_preserving_rows(
    spark, warehouse, spec
):
    table = warehouse.table(spec).create()
    schema = "sk_data date, sk_operadora long"
    for rows in (
        [(JANUARY, 3), (JANUARY, 1), (date(2026, 4, 1), 1)],
        [(JANUARY, 4), (JANUARY, 2)],
    ):
        batch_df = create_df(spark, rows, schema)
        loads.append(
            table,
            batch_df.withColumn("trimestre_ref", quarter_tag(batch_df.sk_data)),
            FIRST,
        )
    before = collect_sorted_tuples(table.read())

    (period,) = compact(table)
    assert collect_sorted_tuples(table.read()) == before
    compacted_df = table.read().filter(table.in_periods([period]))
    assert compacted_df.select(input_file_name()).distinct().count() == 1
    assert [row.sk_operadora for row in compacted_df.collect()] == [1, 2, 3, 4]
    assert compact(table) == []


def test_load_writes_one_sorted_file_per_period_from_mixed_partitions(spark, warehouse):
    table = warehouse.table(MEMBERS).create()
    loads.replace_periods(table, create_multi_month_members_df(spark, 6_000), FIRST)
    files = list(Path(warehouse.root).rglob("*.parquet"))
    assert len(files) == 4
    for file in files:
        keys = pq.ParquetFile(file).read()["sk_operadora"].to_pylist()
        assert keys == sorted(keys)


def test_surrogate_keys_are_unique_after_write_retries(
    spark, warehouse, configure, monkeypatch
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def flaky_by_period(df, spec, original_by_period=loads.by_period):
        return original_by_period(df, spec).mapInArrow(fail_on_first_attempt, df.schema)

    monkeypatch.setattr(loads, "by_period", flaky_by_period)
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    table = warehouse.table(MEMBERS).create()
    assert (
        loads.replace_periods(
            table, create_multi_month_members_df(spark, 6_000), FIRST
        ).rows
        == 6_000
    )
    assert len(table.read().inputFiles()) > 4
    keys = collect_sorted_tuples(table.read(), "sk_beneficiarios")
    assert len(keys) == len(set(keys)) == 6_000


@pytest.mark.parametrize(
    ("target_bytes", "files"), [(1 << 27, {4}), (60_000, range(5, 24))]
)
def test_compaction_respects_target_file_size(spark, warehouse, target_bytes, files):
    table = warehouse.table(MEMBERS).create()
    surrogate_key = monotonically_increasing_id()
    df = create_multi_month_members_df(spark, 60_000).withColumn(
        "sk_beneficiarios", surrogate_key
    )
    table.commit(table.write(loads.conform_to_schema(df, MEMBERS, LOADED_AT)))
    before_df = table.read()

    assert len(compact(table, target_bytes)) == 4
    assert len(table.read().inputFiles()) in files
    assert table.read().count() == 60_000
    assert before_df.exceptAll(table.read()).isEmpty()
    assert compact(table, target_bytes) == []
    assert find_unreferenced_files(table).count() == len(before_df.inputFiles()) == 48


def test_compaction_limits_sort_partition_size_with_skewed_keys(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(MEMBERS).create()
    skewed_df = spark.range(40_000, numPartitions=4).selectExpr(
        "id AS sk_beneficiarios",
        "DATE '2026-01-01' AS sk_data",
        "if(id % 2 = 0, 250, pmod(xxhash64(id), 500)) AS sk_operadora",
    )
    table.commit(table.write(loads.conform_to_schema(skewed_df, MEMBERS, LOADED_AT)))
    before = collect_sorted_tuples(table.read())
    rows_per_sort_task = []

    def count_and_sort(
        df, *sort_cols, original_sort=type(skewed_df).sortWithinPartitions
    ):
        partition_counts_df = df.groupBy(spark_partition_id()).count()
        rows_per_sort_task.extend(count for _, count in partition_counts_df.collect())
        return original_sort(df, *sort_cols)

    monkeypatch.setattr(type(skewed_df), "sortWithinPartitions", count_and_sort)
    assert compact(table, piece_bytes=25_000) == ["2026-01-01"]

    assert max(rows_per_sort_task) < 10_000
    assert collect_sorted_tuples(table.read()) == before
    assert len(table.read().inputFiles()) == 1
    keys = [row.sk_operadora for row in table.read().collect()]
    assert keys == sorted(keys)


def test_compaction_keeps_null_empty_and_special_character_periods_separate(
    spark, warehouse
):
    periods = [None, "", "a/b=%", "1º T", "[1]*"]
    table = warehouse.table(LEDGER).create()
    for key in (1, 2):
        rows = [{"sk_financeiro": key, "trimestre_ref": period} for period in periods]
        new_folders = loads.write_periods(
            table, create_df(spark, rows, LEDGER.struct), periods
        )
        table.commit(table.folders + new_folders)
    before = collect_sorted_tuples(table.read())

    assert set(compact(table)) == set(periods)
    assert collect_sorted_tuples(table.read()) == before
    assert table.read().select(input_file_name()).distinct().count() == len(periods)
    assert compact(table) == []


def test_find_unreferenced_files_excludes_old_files_still_in_use(
    spark, warehouse, fact
):
    loads.replace_periods(
        fact, members(spark, (FEBRUARY, 2, "M"), (FEBRUARY, 2, "FM")), SECOND
    )
    ((path,),) = collect_sorted_tuples(find_unreferenced_files(fact), "path")
    assert "sk_data=2026-02-01" in path
    assert Path(path) not in set(map(Path, fact.read().inputFiles()))
    assert find_unreferenced_files(warehouse.table(LEDGER)).isEmpty()


def test_reloading_same_rows_leaves_quarantine_unchanged(spark, fact):
    rows = [(JANUARY, 2, "F"), (JANUARY, 2, "FM")]
    loads.replace_periods(fact, members(spark, *rows), FIRST)
    after_first_load = collect_sorted_tuples(fact.quarantined())
    loads.replace_periods(fact, members(spark, *reversed(rows)), SECOND)
    assert collect_sorted_tuples(fact.quarantined()) == after_first_load
    loads.replace_periods(fact, members(spark, *rows, (JANUARY, 3, "F")), SECOND)
    assert fact.quarantined().count() == 2


def test_only_files_with_changed_rows_are_rewritten(spark, warehouse, dimension):
    original_files = set(dimension.read().inputFiles())
    loads.insert_if_absent(
        dimension, insurers(spark, ("1", "", ""), ("3", "", "")), SECOND
    )
    (appended_file,) = set(dimension.read().inputFiles()) - original_files
    assert original_files < set(dimension.read().inputFiles())

    paths_before = sorted(Path(warehouse.root).rglob("*"))
    loads.insert_if_absent(dimension, insurers(spark, ("3", "", "")), SECOND)
    loads.upsert(
        dimension, insurers(spark, ("1", "Alfa", "CE"), ("3", None, None)), SECOND
    )
    assert sorted(Path(warehouse.root).rglob("*")) == paths_before

    loads.upsert(
        dimension, insurers(spark, ("1", "Alfa", "CE"), ("3", "Gama", None)), SECOND
    )
    reopened = warehouse.table(INSURERS)
    assert original_files < set(reopened.read().inputFiles())
    assert collect_sorted_tuples(reopened.read(), "nome_fantasia") == [
        ("Alfa",),
        ("Beta",),
        ("Gama",),
    ]
    assert [
        Path(path).name
        for path, _ in collect_sorted_tuples(find_unreferenced_files(reopened))
    ] == [Path(appended_file).name]


def test_partial_update_of_adopted_table_preserves_max_surrogate_key(
    spark, warehouse, tmp_path
):
    snapshot_path = str(tmp_path / "a snapshot")
    for key, registry_number in [(1, "1"), (900_000, "2")]:
        df = create_df(
            spark,
            [{"sk_operadora": key, "registro_ans": registry_number}],
            INSURERS.struct,
        )
        df.write.mode("append").parquet(snapshot_path)
    table = warehouse.table(INSURERS).create(adopt=snapshot_path)
    loads.upsert(table, insurers(spark, ("1", "Alfa", "CE")), FIRST)
    loads.upsert(table, insurers(spark, ("3", "Gama", "CE")), FIRST)
    sorted_rows = collect_sorted_tuples(table.read(), "sk_operadora", "registro_ans")
    assert [registry_number for _, registry_number in sorted_rows] == ["1", "2", "3"]


def test_insurer_lookup_uses_data_skipping(spark, warehouse):
    warehouse.create_tables()
    loads.replace_periods(
        warehouse.table(MEMBERS), create_multi_month_members_df(spark, 800_000), FIRST
    )
    insurer_star = create_star(
        spark, {INSURERS: [{"sk_operadora": 7, "registro_ans": "7"}]}
    )
    star = Star(
        lambda spec: (insurer_star if spec is INSURERS else warehouse.star()).table(
            spec
        )
    )

    result_df = get_insurer_facts(star, ["7", "7", "unknown"])
    assert (
        len(result_df.collect()) == star.members.filter("sk_operadora = 7").count() > 0
    )
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 200_000
    assert get_insurer_facts(star, []).isEmpty()


def test_saved_views_match_reports_in_new_session(spark, warehouse, awkward_folder):
    warehouse = replace(warehouse, root=f"{warehouse.root}/it's here")
    adopt_snapshot(warehouse, awkward_folder, *SOURCED_TABLES)
    before = collect_sorted_tuples(warehouse.star().ledger)
    ingest_external_files(warehouse.table(LEDGER))
    assert collect_sorted_tuples(warehouse.star().ledger) == before
    month, insurer_key = (
        warehouse.star().members.select("sk_data", "sk_operadora").first()
    )
    batch_df = members(spark, (JANUARY, insurer_key, "F"))
    loads.append(warehouse.table(MEMBERS), batch_df, FIRST, replacing=[str(month)])
    warehouse.create_tables()
    assert save_views(warehouse) == save_views(warehouse)

    new_session = spark.newSession()
    star = warehouse.star()
    run_saved_views(new_session, warehouse.root)
    reports = {
        "vw_sinistralidade": loss_ratio(star),
        "vw_market_share": market_share(star),
    }
    for name, expected_df in (
        reports | {spec.name: star.table(spec) for spec in ALL_TABLES}
    ).items():
        assert new_session.table(name).dtypes == expected_df.dtypes
        assert collect_sorted_tuples(new_session.table(name)) == collect_sorted_tuples(
            expected_df
        )


def test_period_filter_prunes_partitions(fact):
    plan = final_plan(fact.read().filter(col("sk_data") == JANUARY))
    assert "2026-01-01" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_copied_warehouse_reads_from_new_location(tmp_path, warehouse, fact):
    warehouse_copy = replace(
        warehouse, root=str(shutil.copytree(warehouse.root, tmp_path / "a copy"))
    )
    df = warehouse_copy.table(MEMBERS).read()
    assert collect_sorted_tuples(df) == collect_sorted_tuples(fact.read())
    assert all("copy" in path for path in df.inputFiles())
