"""Tests for approximate statistics against exact values and the alert model against held-out labels."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.ml import PipelineModel

from ledgersift.insights import jobs
from tests.support.compare import STATEMENTS, to_row_multiset, run_sql
from tests.support.exports import Export


def area_under_roc(labeled_scores):
    positives, negatives = (
        [score for label, score in labeled_scores if label == target]
        for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    source = str(data_dir / "sf0.1")
    key_columns = ["feed", "column_name"]
    exact = to_row_multiset(
        run_sql(STATEMENTS.query("exact_column_profile"), source),
        [*key_columns, "distinct_values"],
    )
    estimated = to_row_multiset(
        jobs.approx_column_profile(spark, source), [*key_columns, "distinct_estimate"]
    )
    for (*exact_key, exact_count), (*estimate_key, estimate) in zip(
        sorted(exact), sorted(estimated), strict=True
    ):
        assert exact_key == estimate_key and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_profile_distinguishes_null_from_empty_string(spark, export, tmp_path):
    for row in export.rows("cards"):
        row.update(pan=None, expiry="")
    profile = jobs.approx_column_profile(spark, export.write(tmp_path)).where(
        "column_name IN ('pan', 'expiry')"
    )
    actual = to_row_multiset(
        profile, ["column_name", "max_length", "distinct_estimate"]
    )
    assert set(actual) == {("pan", None, 0), ("expiry", 0, 1)}


def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, export, tmp_path
):
    transaction = export.current("transactions")[0]
    cents = [i * 7919 % 60_013 - 500 for i in range(60_000)]
    export.tables["card_transactions"] = [
        {**transaction, "amount": f"{value / 100:.2f}"} for value in cents
    ]
    (row,) = jobs.approx_amount_quantiles(spark, export.write(tmp_path)).collect()
    sorted_cents = sorted(cents)
    tolerance = 0.002 * len(cents) + 1
    for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
        min_rank = bisect_left(sorted_cents, estimate * 100) + 1
        max_rank = bisect_right(sorted_cents, estimate * 100)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(cents) <= max_rank + tolerance
        )


def test_model_outperforms_raw_score_on_held_out_alerts(
    spark, data_dir, settings, warehouse
):
    predictions = jobs.alert_outcome_model(
        spark, str(data_dir / "sf0.1"), settings
    ).collect()
    assert all(0 <= row.probability <= 1 for row in predictions)
    held_out = warehouse.read("triage/scores").dropna().collect()
    model_auc = area_under_roc([(row.label, row.probability) for row in held_out])
    baseline_auc = area_under_roc([(row.label, row.score) for row in held_out])
    assert model_auc >= max(0.6, baseline_auc + 0.05)

    reported = dict(
        warehouse.read("triage/held_out_quality")
        .select("ranking", "area_under_roc")
        .collect()
    )
    assert reported == pytest.approx(
        {"model": model_auc, "raw_score": baseline_auc}, abs=1e-12
    )
    assert len(PipelineModel.load(warehouse.path("triage/model")).stages) == 2


def test_scored_alert_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    before = dict(
        to_row_multiset(
            jobs.alert_outcome_model(spark, odd_dir), ["alert_id", "probability"]
        ).keys()
    )
    export = Export.read(odd_dir)
    for alert in export.rows("fraud_alerts"):
        if alert["alert_id"] in before:
            alert["disposition"] = "true_positive"
    after = to_row_multiset(
        jobs.alert_outcome_model(spark, export.write(tmp_path)),
        ["alert_id", "probability"],
    )
    assert len(set(before.values())) > 1
    assert dict(after.keys()) == pytest.approx(before, abs=1e-6)


def test_probability_defaults_to_half_for_single_class_training_data(
    spark, export, tmp_path
):
    for alert in export.rows("fraud_alerts"):
        alert["disposition"] = "false_positive"
    assert set(
        to_row_multiset(
            jobs.alert_outcome_model(spark, export.write(tmp_path)), ["probability"]
        )
    ) == {(0.5,)}
