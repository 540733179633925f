"""Tests for model accuracy on held-out claims and for target leakage."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxsieve.functions.rules import violates_any_rule
from rxsieve.models import classifiers, defect_mixes, rule_mining
from rxsieve.models.anomalies import claim_anomaly_scores
from rxsieve.models.forecast import claim_volume_forecast
from rxsieve.models.frequency_model import FrequencyModel, categorical_feature
from rxsieve.models.pricing import expected_paid_model
from rxsieve.scaling import joins
from rxsieve.schema import AMOUNT_COLUMNS, CLAIM_STATUSES, DEFECTS, PLAN_TYPES
from rxsieve.sources.tables import read_claims, read_table
from tests.compare import column_values, sorted_rows
from tests.costs import collect_stage_metrics
from tests.made_up import claim, day, create_df


@pytest.fixture
def claims(spark, medium_dir):
    return read_claims(spark, medium_dir)


def _to_pandas(df):
    return df.toArrow().to_pandas()


def _mask_columns_since(claims, *columns, since=classifiers.DEFAULT_CUTOFF):
    before_cutoff = F.col("dispensing_date") < since
    return claims.withColumns(
        {name: F.when(before_cutoff, F.col(name)) for name in columns}
    ).repartition(3)


def test_frequency_model_smooths_towards_parent_cell(spark, tmp_path):
    rows = [claim(plan_type="Medicaid", claim_status="Rejected")] * 2 + [claim()] * 4
    features = [categorical_feature("plan_type", PLAN_TYPES)]
    model = FrequencyModel(
        features, "claim_status", ["Rejected", "Paid"], prior_claims=2
    )
    model.train(create_df(spark, rows), str(tmp_path))

    test_df = create_df(
        spark, [claim(plan_type=plan) for plan in (None, "Commercial", "Medicaid")]
    )
    scored = model.score(test_df, str(tmp_path)).select(
        "plan_type", F.get("probabilities", 0)
    )
    base_rate = (2 + 1) / (6 + 2)
    expected = [base_rate, (0 + 2 * base_rate) / (4 + 2), (2 + 2 * base_rate) / (2 + 2)]
    assert [risk for _, risk in sorted_rows(scored)] == pytest.approx(expected)


def test_defect_classifier_predicts_holdout_labels_without_leakage(
    spark, claims, tmp_path
):
    result = classifiers.defect_label_classifier(claims, f"{tmp_path}/seen")
    labelled = _to_pandas(
        result.where(F.col("data_quality_flag").isin(*classifiers.LABELS))
    )
    is_correct = labelled.predicted_flag == labelled.data_quality_flag
    recalls = is_correct.groupby(labelled.data_quality_flag).mean()
    assert labelled.dispensing_date.dropna().min() >= classifiers.DEFAULT_CUTOFF
    assert is_correct.mean() >= 0.92 and recalls.mean() >= 0.70
    assert labelled.confidence.mean() == pytest.approx(is_correct.mean(), abs=0.02)

    reported = spark.read.parquet(f"{tmp_path}/seen/recall")
    assert dict(sorted_rows(reported, "data_quality_flag", "recall")) == pytest.approx(
        dict(recalls)
    )
    masked_claims = _mask_columns_since(claims, "data_quality_flag")
    masked_result = classifiers.defect_label_classifier(
        masked_claims, f"{tmp_path}/blind"
    )
    assert sorted_rows(masked_result.drop("data_quality_flag")) == sorted_rows(
        result.drop("data_quality_flag")
    )


def test_rejection_risk_meets_auc_and_calibration_targets(claims, tmp_path):
    result = classifiers.rejection_risk_model(claims, f"{tmp_path}/seen")
    labelled = _to_pandas(result.where(F.col("claim_status").isin(*CLAIM_STATUSES)))
    is_rejected = labelled.claim_status == "Rejected"
    mean_rank = labelled.rejection_risk.rank()[is_rejected].mean()
    assert (mean_rank - (is_rejected.sum() + 1) / 2) / (~is_rejected).sum() >= 0.75
    assert labelled.rejection_risk.mean() == pytest.approx(is_rejected.mean(), abs=0.02)

    masked_claims = _mask_columns_since(
        claims, "claim_status", "rejection_code", "data_quality_flag"
    )
    masked_result = classifiers.rejection_risk_model(masked_claims, f"{tmp_path}/blind")
    assert sorted_rows(masked_result.drop("claim_status")) == sorted_rows(
        result.drop("claim_status")
    )


def test_price_model_outperforms_catalog_midpoint_baseline(
    spark, claims, medium_dir, tmp_path
):
    catalog = read_table(spark, medium_dir, "drug_catalog")
    result = expected_paid_model(claims, catalog, f"{tmp_path}/seen")
    priced = _to_pandas(result.where("paid_amount > 0").join(catalog, "ndc_code"))
    paid = priced.paid_amount.astype(float)
    midpoint = (priced.low_cost + priced.high_cost) / 2
    median_error = ((priced.expected_paid - paid).abs() / paid).median()
    assert median_error <= 0.6 * ((midpoint.astype(float) - paid).abs() / paid).median()
    assert (
        priced.overpriced.equals(paid > 2 * priced.expected_paid)
        and priced.overpriced.any()
    )

    masked_result = expected_paid_model(
        _mask_columns_since(claims, *AMOUNT_COLUMNS), catalog, f"{tmp_path}/blind"
    )
    columns = ("claim_id", "ndc_code", "expected_paid")
    assert sorted_rows(masked_result, *columns) == sorted_rows(result, *columns)


def test_price_model_fits_prices_outside_catalog_range_and_long_days_supply(
    spark, tmp_path
):
    cost_ranges = {"00000000011": (5, 15), "00000000012": (20, 20)}
    catalog_rows = [
        dict(ndc_code=code, low_cost=Decimal(low), high_cost=Decimal(high))
        for code, (low, high) in cost_ranges.items()
    ]
    variants = [
        {"paid_amount": "40"},
        {"paid_amount": "30", "days_supply": None},
        {"paid_amount": "400", "days_supply": 365},
        {"paid_amount": "200", "ndc_code": "00000000012"},
    ]
    rows = [claim(**variant) for variant in variants] * 300 + [
        claim(paid_amount="99999")
    ] * 20
    rows += [claim(**variant, dispensing_date=day(300)) for variant in variants]
    catalog = create_df(spark, catalog_rows, "drug_catalog")
    result = expected_paid_model(create_df(spark, rows), catalog, str(tmp_path))
    assert [
        price for _, price in sorted_rows(result, "paid_amount", "expected_paid")
    ] == pytest.approx([30, 40, 200, 400], rel=0.03)


def test_models_score_all_edge_case_claims_outside_training_set(
    spark, awkward_dir, as_if_huge, tmp_path
):
    claims = read_claims(spark, awkward_dir)
    catalog = read_table(spark, awkward_dir, "drug_catalog")
    pre_cutoff = claims.where(F.col("dispensing_date") < classifiers.DEFAULT_CUTOFF)

    labels = classifiers.defect_label_classifier(claims, f"{tmp_path}/labels")
    train_count = pre_cutoff.where(
        pre_cutoff.data_quality_flag.isin(*classifiers.LABELS)
    ).count()
    is_valid = labels.predicted_flag.isin(
        *classifiers.LABELS
    ) & labels.confidence.between(0, 1)
    assert (
        labels.where(is_valid).count() == labels.count() == claims.count() - train_count
    )

    risks = classifiers.rejection_risk_model(claims, f"{tmp_path}/risks")
    train_count = pre_cutoff.where(
        pre_cutoff.claim_status.isin(*CLAIM_STATUSES)
    ).count()
    is_valid = risks.rejection_risk.between(0, 1)
    assert (
        risks.where(is_valid).count() == risks.count() == claims.count() - train_count
    )

    prices = expected_paid_model(claims, catalog, f"{tmp_path}/prices")
    holdout = claims.exceptAll(pre_cutoff.where("paid_amount > 0")).join(
        catalog, "ndc_code"
    )
    is_valid = (prices.expected_paid > 0) & prices.overpriced.isNotNull()
    assert prices.where(is_valid).count() == prices.count() == holdout.count()


def test_pharmacy_clusters_are_compact_converged_and_deterministic(claims):
    result = defect_mixes.pharmacy_defect_clusters(claims)
    pdf = _to_pandas(result)
    points = pdf[list(defect_mixes.SHARE_COLUMNS)].to_numpy()
    labels = pdf.cluster_no.to_numpy()
    assert set(labels) == set(range(5))

    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.01
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
    assert sorted_rows(
        defect_mixes.pharmacy_defect_clusters(claims.repartition(5))
    ) == sorted_rows(result)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_up_to_k_distinct_defect_distributions_get_separate_clusters(spark, kinds):
    rows = [
        claim(pharmacy_id=f"P{n}", data_quality_flag=DEFECTS[n % kinds])
        for n in range(11)
    ]
    rows += [
        rows[0],
        rows[0] | {"pharmacy_id": None},
        claim(),
        claim(data_quality_flag=None),
    ]
    result = defect_mixes.pharmacy_defect_clusters(create_df(spark, rows))
    assert result.count() == 11
    assert sorted_rows(result)[0][:-1] == ("P0", 2, 1, 0, 0, 0, 0)
    assert set(column_values(result, "cluster_no")) == set(range(kinds))
    assert (
        len(set(sorted_rows(result, *defect_mixes.SHARE_COLUMNS, "cluster_no")))
        == kinds
    )


def test_forecast_is_accurate_without_leakage(claims):
    result = claim_volume_forecast(claims)
    pdf = _to_pandas(result)
    tolerance = 0.05 * pdf.actual_claims + np.sqrt(pdf.actual_claims + 1)
    assert len(pdf) == 84
    assert (pdf.forecast_claims - pdf.actual_claims).abs().sum() <= tolerance.sum()

    daily_counts = claims.groupBy("plan_type", "dispensing_date").count()
    joined = result.join(daily_counts, ["plan_type", "dispensing_date"], "left").fillna(
        0
    )
    assert joined.where("actual_claims != count").isEmpty()
    masked_result = claim_volume_forecast(
        _mask_columns_since(claims, "plan_type", since=date(2025, 12, 4))
    )
    assert sorted_rows(masked_result.drop("actual_claims")) == sorted_rows(
        result.drop("actual_claims")
    )


def test_forecast_ignores_outlier_dates_and_bulk_load_spike(spark):
    dates = [date(2025, 12, 3) - timedelta(offset) for offset in range(200)]
    rows = [
        claim(dispensing_date=d)
        for d in dates
        for _ in range(40 if d.weekday() < 5 else 10)
    ]
    rows += [claim(dispensing_date=date(2025, 11, 3))] * 4000
    rows += [
        claim(dispensing_date=outlier)
        for outlier in (None, date(1900, 1, 1), date(2022, 1, 1))
    ]
    for plan, forecast_date, _, forecast in claim_volume_forecast(
        create_df(spark, rows)
    ).collect():
        expected = (40 if forecast_date.weekday() < 5 else 10) * (plan == "Commercial")
        assert forecast == pytest.approx(expected, rel=0.1, abs=0.01)


def test_forecast_uses_history_before_long_outage(spark):
    dates = [
        date(2025, 12, 3) - timedelta(offset) for offset in [0, 1, *range(94, 500)]
    ]
    rows = [
        claim(dispensing_date=d)
        for d in dates
        for _ in range(80 if d.weekday() < 5 else 20)
    ]
    forecasts = claim_volume_forecast(
        create_df(spark, rows), plan_types=["Commercial"]
    ).collect()
    for _, forecast_date, _, forecast in forecasts:
        assert forecast == pytest.approx(
            80 if forecast_date.weekday() < 5 else 20, rel=0.05
        )


def test_forecast_adapts_to_tenfold_level_shift(spark):
    daily_counts = {
        date(2025, 12, 3) - timedelta(offset): 100 if offset < 300 else 10
        for offset in range(700)
    }
    rows = [
        claim(dispensing_date=d)
        for d, count in daily_counts.items()
        for _ in range(count)
    ]
    result = claim_volume_forecast(create_df(spark, rows), plan_types=["Commercial"])
    assert all(
        70 < forecast < 160 for forecast in column_values(result, "forecast_claims")
    )


def test_forecast_counts_days_without_claims_as_zero(spark):
    rows = [
        claim(dispensing_date=date(2025, 12, 3) - timedelta(offset))
        for offset in range(0, 600, 4)
    ]
    result = claim_volume_forecast(create_df(spark, rows), plan_types=["Commercial"])
    assert np.mean(column_values(result, "forecast_claims")) == pytest.approx(
        0.25, rel=0.1
    )


def test_forecast_decays_after_prolonged_inactivity(spark):
    rows = [
        claim(dispensing_date=date(2025, 12, 3) - timedelta(offset))
        for offset in range(252, 500)
    ]
    result = claim_volume_forecast(
        create_df(spark, rows * 64), plan_types=["Commercial"]
    )
    assert max(column_values(result, "forecast_claims")) < 2


def test_forecast_adapts_to_shift_in_plan_distribution(spark):
    dates = [date(2025, 12, 3) - timedelta(offset) for offset in range(700)]
    medicaid_counts = {2024: 2, 2025: 6}
    rows = [
        claim(
            dispensing_date=d,
            plan_type="Medicaid" if n < medicaid_counts[d.year] else "Commercial",
        )
        for d in dates
        for n in range(10)
    ]
    expected = {"Commercial": 4, "Medicare Part D": 0, "Medicaid": 6}
    for plan, _, _, forecast in claim_volume_forecast(create_df(spark, rows)).collect():
        assert forecast == pytest.approx(expected[plan], rel=0.01)


@pytest.mark.parametrize("days_ago", [[1], [2, 2, 2], [400], [1, 3, 80]])
def test_forecast_is_bounded_for_sparse_history(spark, days_ago):
    rows = [
        claim(dispensing_date=date(2025, 12, 4) - timedelta(offset))
        for offset in days_ago
    ]
    forecasts = column_values(
        claim_volume_forecast(create_df(spark, rows)), "forecast_claims"
    )
    assert len(forecasts) == 84 and all(
        0 <= forecast <= len(rows) for forecast in forecasts
    )


def test_anomalous_claims_score_highest_with_expected_reason(spark):
    anomalies = {
        "DRUG": {"drug_tier": "Specialty"},
        "QUANTITY": {"quantity_dispensed": 900},
        "PRICE": {"paid_amount": "100"},
        "PHARMACY": {"pharmacy_id": None},
    }
    rows = [
        claim(claim_id=reason, **overrides) for reason, overrides in anomalies.items()
    ]
    rows += [claim()] * 252 + [claim(claim_id="breaks a rule", ndc_code="123")]
    result = claim_anomaly_scores(create_df(spark, rows))
    scores = sorted_rows(result, "claim_id", "main_reason", "anomaly_score")

    rarity_score = 8 - (8 / 256 + 255 / 256 * math.log2(256 / 255))

    def score_outlier(factor):
        return 2.5 * math.log2(1 + (math.log(factor) / 0.1) ** 2 / 4)

    expected = {
        "DRUG": rarity_score,
        "PHARMACY": rarity_score * 4 / 3,
        "PRICE": score_outlier(10),
        "QUANTITY": score_outlier(30),
    }
    assert scores[:252] == [("C1", None, 0)] * 252
    assert scores[252:] == [
        (r, r, pytest.approx(bits, abs=0.02)) for r, bits in expected.items()
    ]


def test_unseen_values_and_extreme_prices_get_high_anomaly_scores(spark, claims):
    baseline = (
        claims.where(~violates_any_rule())
        .where("paid_amount BETWEEN 20 AND 90")
        .first()
    )
    overpriced = [
        baseline.asDict()
        | {"claim_id": f"x{factor}", "paid_amount": baseline.paid_amount * factor}
        for factor in (4, 10_000)
    ]
    unseen_ids = {
        "ndc_code": "99999999998",
        "prescriber_npi": "9999999998",
        "pharmacy_id": "PH0",
    }
    unseen_claim = claim(
        claim_id="new", quantity_dispensed=900_000, paid_amount="9999999", **unseen_ids
    )
    result = claim_anomaly_scores(
        claims.unionByName(create_df(spark, [unseen_claim, *overpriced]))
    )
    scores = _to_pandas(result).set_index("claim_id").anomaly_score
    assert (scores > scores["new"]).mean() < 0.001
    assert scores["x10000"] > scores["x4"] + 5 > scores.median() + 5


def test_hot_key_detection_does_not_recompute_joins(spark, awkward_dir, as_if_huge):
    with patch.object(joins, "find_hot_keys", wraps=joins.find_hot_keys) as spy:
        claim_anomaly_scores(read_claims(spark, awkward_dir))
    plans = [
        call.args[0]._jdf.queryExecution().analyzed().toString()
        for call in spy.mock_calls
    ]
    assert plans and not any("Join" in plan for plan in plans)


def test_each_valid_claim_gets_one_anomaly_score(spark, awkward_dir, request):
    claims = read_claims(spark, awkward_dir)
    scores = claim_anomaly_scores(claims)
    assert sorted_rows(scores, "claim_id") == sorted_rows(
        claims.where(~violates_any_rule()), "claim_id"
    )
    assert min(column_values(scores, "anomaly_score")) >= 0
    request.getfixturevalue("as_if_huge")
    assert sorted_rows(claim_anomaly_scores(claims)) == sorted_rows(scores)


def _regular_claims() -> list[dict]:
    rng, rows = random.Random(8), []
    for i in range(3000):
        member = rng.randrange(200)
        plan_paid = rng.randrange(50, 90)
        dispensing_day = rng.randrange(300)
        is_rejected = rng.random() < 0.2
        rows.append(
            claim(
                claim_id=f"C-{i:05}",
                member_id=f"M{member:03}",
                member_state=["CA", "TX", "O'"][member % 3],
                plan_type=rng.choice(PLAN_TYPES) if i else "stray",
                dispensing_date=day(dispensing_day),
                claim_submission_date=day(dispensing_day + rng.randrange(4)),
                paid_amount=100,
                plan_paid_amount=plan_paid,
                copay_amount=100 - plan_paid,
                claim_status="Rejected" if is_rejected else "Paid",
                rejection_code="PA_REQUIRED" if is_rejected else None,
            )
        )
    return rows


def test_rule_mining_suggests_executable_rules_for_known_patterns(spark):
    defective = claim(
        claim_id="bad", claim_submission_date=day(-3), data_quality_flag=None
    )
    claims = create_df(spark, [*_regular_claims(), defective])
    rules = rule_mining.suggested_validation_rules(claims).collect()
    by_condition = {rule.condition: rule for rule in rules}
    expected_failures = {
        "member_id IS NOT NULL": (0, 0),
        "plan_type IN ('Commercial', 'Medicaid', 'Medicare Part D')": (1, 0),
        r"member_state IN ('CA', 'O\'', 'TX')": (0, 0),
        "plan_paid_amount BETWEEN 50.00 AND 89.00": (0, 1),
        "dispensing_date <= claim_submission_date": (0, 1),
        "paid_amount = copay_amount + plan_paid_amount": (0, 0),
        "(rejection_code IS NOT NULL) = (claim_status = 'Rejected')": (0, 0),
    }
    for condition, failures in expected_failures.items():
        rule = by_condition[condition]
        assert (rule.clean_failures, rule.flagged_failures) == failures
    assert "rejection_code IS NOT NULL" not in by_condition
    assert "claim_submission_date <= dispensing_date" not in by_condition

    dependencies = {
        (r.related_column, r.column_name) for r in rules if r.rule_kind == "DEPENDENCY"
    }
    assert dependencies == {("member_id", "member_state")}
    formats = [rule.condition for rule in rules if rule.rule_kind == "FORMAT"]
    assert column_values(rule_mining.rule_failures(claims, formats), "claim_id") == [
        "bad",
        "bad",
    ]


def test_rule_mining_supports_large_allowlists_and_avoids_date_literals(
    spark, tmp_path
):
    rows = [
        row | {"pharmacy_id": f"PH{n % 61}"} for n, row in enumerate(_regular_claims())
    ]
    rules = rule_mining.suggested_validation_rules(
        create_df(spark, rows), 0.03, str(tmp_path), 500
    )
    rules = {(rule.rule_kind, rule.column_name): rule for rule in rules.collect()}
    assert rules["VALUE_LIST", "pharmacy_id"].condition.count("PH") == 61
    member_rule = rules["VALUE_LIST", "member_id"]
    assert (
        member_rule.condition,
        member_rule.listed_entries,
        member_rule.clean_failures,
    ) == (None, 200, 0)
    assert ("VALUE_LIST", "claim_id") not in rules
    assert rules["RANGE", "submission_lag_days"].condition.endswith("BETWEEN 0 AND 3")
    assert not any("DATE '" in (rule.condition or "") for rule in rules.values())

    new_claims = create_df(spark, [rows[1], rows[1] | {"member_id": "M777"}])
    failures = rule_mining.allowlist_failures(
        new_claims, spark.read.parquet(str(tmp_path))
    )
    assert sorted_rows(failures) == [("C-00001", "VALUE_LIST", "member_id", "M777")]


def test_suggested_rules_report_exact_failure_counts(spark, awkward_dir, as_if_huge):
    claims = read_claims(spark, awkward_dir)
    rules = rule_mining.suggested_validation_rules(claims, 0.1).where(
        "condition IS NOT NULL"
    )
    reported = dict(sorted_rows(rules, "condition", "clean_failures"))
    failures = rule_mining.rule_failures(
        claims.where("data_quality_flag = 'CLEAN'"), reported
    )
    actual = dict(sorted_rows(failures.groupBy("condition").count()))
    assert actual and reported == dict.fromkeys(reported, 0) | actual


def test_few_duplicate_ids_give_exact_counts_with_low_shuffle_overhead(spark):
    def mine_and_measure_shuffle(rows):
        rules = []
        suggest = rule_mining.suggested_validation_rules
        stages = collect_stage_metrics(
            spark, lambda: rules.extend(suggest(create_df(spark, rows)).collect())
        )
        return rules, sum(stage.shuffleWriteRecords() for stage in stages)

    rows = _regular_claims()
    _, baseline_shuffle_records = mine_and_measure_shuffle(rows)
    rules, shuffle_records = mine_and_measure_shuffle(
        [*rows, *rows[:40], rows[0] | {"member_state": "NY"}]
    )
    assert 0 < shuffle_records < 1.2 * baseline_shuffle_records
    claim_id_rules = {
        rule.column_name: rule for rule in rules if rule.related_column == "claim_id"
    }
    for name, failures in {"member_id": 0, "member_state": 1}.items():
        assert (
            claim_id_rules[name].clean_claims,
            claim_id_rules[name].clean_failures,
        ) == (41, failures)
