"""Test sketch accuracy against exact results and models against their quality thresholds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc, when

from starmart.jobs import estimates
from starmart.jobs.definitions import expand
from starmart.jobs.inputs import read_snapshot
from starmart.models.peers import peer_groups
from starmart.models.risk import forecast_critical_ratios
from starmart.models.wordings import suggest_groups
from starmart.plans.sketches import GRAINS, QUANTILES, balance_quantiles
from starmart.schema import INSURERS, LEDGER, MEMBERS, MONEY
from starmart.sources.layouts import BALANCES
from starmart.star import Star
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    get_sample_data_dir,
    create_star,
    collect_sorted_tuples,
)

HOLDOUT_RATIOS_SQL = expand("""
    WITH quarters AS (
        SELECT registro_ans, 4 * ano + trimestre AS quarter, {{revenue()}} AS receita,
               coalesce({{expense()}}, 0) AS despesa
        FROM {{insurer_ledger}} GROUP BY ALL
    )
    SELECT registro_ans, {{percent(earlier.despesa, earlier.receita)}} AS previous_ratio,
           {{above(latest.despesa, latest.receita, 90)}} AS was_critical
    FROM quarters earlier JOIN quarters latest USING (registro_ans)
    WHERE latest.quarter = (SELECT max(quarter) FROM quarters)
      AND earlier.quarter = latest.quarter - 1 AND earlier.receita > 0 AND latest.receita > 0
""")

INSURER_PROFILES_SQL = expand("""
    SELECT registro_ans, avg_members, coalesce(sinistralidade_pct, 0) AS ratio_pct
    FROM (
        SELECT registro_ans, {{members()}} / count(DISTINCT sk_data) AS avg_members
        FROM {{insurer_members}} GROUP BY ALL
    ) JOIN {{insurer_results}} USING (registro_ans)
    WHERE avg_members > 0 AND receita > 0
""")


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    if request.param == "sample":
        return get_sample_data_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_folder")


def compute_roc_auc(scores, labels):
    positive = scores[labels][:, None]
    negative = scores[~labels][None, :]
    return np.mean((positive > negative) + (positive == negative) / 2)


def test_approx_active_counts_are_within_tolerance(spark, folder):
    exact = {}
    for grain, group_cols in GRAINS.items():
        columns = ", ".join(
            c if c in group_cols else f"NULL AS no_{c}" for c in GRAINS["state_month"]
        )
        counts_sql = f"""
            SELECT {columns}, count(*), count(DISTINCT sk_operadora), count(DISTINCT sk_produto)
            FROM (SELECT *, year(sk_data) AS ano, month(sk_data) AS mes FROM stored_members)
            GROUP BY 1, 2, 3
        """
        for row in run_sql(counts_sql, folder).to_pylist():
            values = tuple(row.values())
            exact[grain, *values[:3]] = values[3:]

    approx = {
        row[:4]: row[4:]
        for row in estimates.approx_active_counts(spark, folder).collect()
    }
    assert {key: approx[key][0] for key in approx} == {
        key: exact[key][0] for key in exact
    }
    for col_index in (1, 2):
        expected = np.array([exact[key][col_index] for key in exact])
        error = np.abs(np.array([approx[key][col_index] for key in exact]) - expected)
        assert np.sum(error <= np.maximum(0.05 * expected, 2)) >= 0.95 * len(expected)
        assert np.all(error <= np.maximum(0.15 * expected, 3))
        assert np.all(error[expected == 0] == 0)


def assert_quantiles_within_tolerance(ledger_df):
    groups = defaultdict(list)
    balances = (
        ledger_df.select("trimestre_ref", "grupo_conta", "vl_saldo_final")
        .toArrow()
        .to_pylist()
    )
    for row in balances:
        groups[row["trimestre_ref"], row["grupo_conta"]].append(row["vl_saldo_final"])
    actual = balance_quantiles(Star({LEDGER: ledger_df}.get)).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = sorted(groups[row.trimestre_ref, row.grupo_conta])
        n = len(values)
        tolerance = 0.001 * len(values) + 1
        assert (row.row_count, row.min_balance, row.max_balance) == (
            n,
            values[0],
            values[-1],
        )
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n <= max_rank + tolerance


def test_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    assert_quantiles_within_tolerance(read_snapshot(spark, folder).ledger)


def test_quantiles_are_accurate_for_large_group_beyond_double_precision(spark):
    balance = (lit(Decimal("9999999999999999.99")) - col("id") * Decimal("0.01")).cast(
        MONEY
    )
    group_cols = {"trimestre_ref": lit("1T2026"), "grupo_conta": lit("x")}
    columns = group_cols | {"vl_saldo_final": balance}
    assert_quantiles_within_tolerance(
        spark.range(300_000, numPartitions=5).withColumns(columns)
    )


def test_risk_is_probability_for_each_insurer_with_both_ratios(spark, folder):
    scores_df = estimates.critical_ratio_risk(spark, folder)
    assert_same_rows(scores_df.drop("risk"), run_sql(HOLDOUT_RATIOS_SQL, folder))
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_tuples(scores_df, "risk"))


def test_risk_auc_is_comparable_to_baseline_without_holdout_leakage(spark):
    star = read_snapshot(spark, get_sample_data_dir("sf0.1"))
    forecast = forecast_critical_ratios(star)
    scores_pdf = forecast.scores.toPandas()
    labels = scores_pdf.was_critical.to_numpy()
    auc = compute_roc_auc(scores_pdf.risk.to_numpy(), labels)
    assert auc >= compute_roc_auc(scores_pdf.previous_ratio.to_numpy(), labels) - 0.05
    assert forecast.auc == pytest.approx(auc, abs=0.005)

    quarter = trunc("sk_data", "quarter")
    amount = col("vl_saldo_final")
    (latest_quarter,) = star.ledger.agg(F.max(quarter)).first()
    is_holdout_claim = (quarter == latest_quarter) & (
        col("grupo_conta") == "DESPESA_ASSISTENCIAL"
    )
    perturbed_amount = when(is_holdout_claim, amount * 2).otherwise(amount).cast(MONEY)
    tables = {
        INSURERS: star.insurers,
        LEDGER: star.ledger.withColumn("vl_saldo_final", perturbed_amount),
    }
    perturbed_scores = dict(
        collect_sorted_tuples(
            forecast_critical_ratios(Star(tables.get)).scores, "registro_ans", "risk"
        )
    )
    assert perturbed_scores == pytest.approx(
        dict(zip(scores_pdf.registro_ans, scores_pdf.risk, strict=True))
    )


def test_peer_groups_converge_with_low_within_cluster_variance(spark, folder):
    peers_df = estimates.insurer_peer_groups(spark, folder)
    assert_same_rows(peers_df.drop("peer_group"), run_sql(INSURER_PROFILES_SQL, folder))
    peers_pdf = peers_df.toPandas()
    if peers_pdf.empty:
        return
    features = np.column_stack(
        [np.log(peers_pdf.avg_members), peers_pdf.ratio_pct.clip(0, 150)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids, assignments = np.unique(peers_pdf.peer_group, return_inverse=True)
    centroids = np.array(
        [features[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    squared_distances = ((features[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert list(cluster_ids) == [1, 2, 3, 4, 5]
    assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.95
    assert (
        squared_distances[np.arange(len(features)), assignments].sum()
        <= 0.4 * (features**2).sum()
    )


@pytest.mark.parametrize("insurers", [1, 3])
def test_identical_insurers_form_one_peer_group(spark, insurers):
    keys = [{"sk_operadora": n, "sk_data": date(2026, 1, 1)} for n in range(insurers)]
    tables = {
        INSURERS: [key | {"registro_ans": str(key["sk_operadora"])} for key in keys],
        MEMBERS: [key | {"qtd_beneficiarios": 7} for key in keys],
        LEDGER: [
            key | {"grupo_conta": "RECEITA_EVENTOS", "vl_saldo_final": 3}
            for key in keys
        ],
    }
    assert (
        collect_sorted_tuples(peer_groups(create_star(spark, tables)), "peer_group")
        == [(1,)] * insurers
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_suggestions_meet_minimum_agreement_with_rules(spark, scale):
    rows = estimates.suggest_account_groups(spark, get_sample_data_dir(scale)).collect()
    match_count = sum(
        row.row_count for row in rows if row.suggested_group == row.rule_group
    )
    assert match_count >= 0.6 * sum(row.row_count for row in rows)
    assert all(0 <= row.confidence <= 1 for row in rows)


@pytest.mark.parametrize(
    ("known", "suggested"),
    [
        (
            [
                ("Internação geral", "A"),
                ("Aluguel de salas", "B"),
                ("Internações", None),
                (None, "C"),
            ],
            "A",
        ),
        ([("", "A"), ("", "A"), ("1", "B")], "A"),
        ([("Aluguel de salas", "")], ""),
        ([("Internações", None)], "OUTROS"),
    ],
)
def test_suggestions_use_training_labels_and_ignore_case_and_surrounding_whitespace(
    spark, known, suggested
):
    # Every load uses an Observation, after which the session can no longer be serialized for tasks.
    spark.range(1).observe(Observation(), count("*")).collect()
    ledger_df = create_df(spark, known, "descricao_conta string, grupo_conta string")
    descriptions = ["Internações", "\xa0INTERNAÇÕES\t", "", None]
    batch = {
        BALANCES: create_df(spark, [(d,) for d in descriptions], "descricao string")
    }
    suggestions_df = suggest_groups(batch, Star({LEDGER: ledger_df}.get))
    predictions = {
        row.descricao: (row.suggested_group, row.confidence)
        for row in suggestions_df.collect()
    }
    assert set(predictions) == set(descriptions) - {None}
    assert predictions["Internações"] == predictions["\xa0INTERNAÇÕES\t"]
    assert predictions["Internações"][0] == suggested
    assert all(0 < confidence <= 1 for _, confidence in predictions.values())
