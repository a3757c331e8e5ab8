"""Compare sketches with exact results and evaluate models on held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tellerhouse.analytics.sketches import estimate_amount_quantiles
from tellerhouse.learning.forecast import forecast_cash
from tellerhouse.learning.segments import SEGMENT_FEATURES, segment_cards
from tellerhouse.model import TRANSACTIONS, FRAUD_REVIEWS
from tellerhouse.plans import analytics, analytics_sql, learning, learning_sql
from tellerhouse.plans.bank import Bank
from tellerhouse.plans.learning import CUTOFF
from tests.support.banks import (
    Scenario,
    assert_same_rows,
    check_scenarios,
    collect_rows,
    table,
    write_tables,
)
from tests.support.rows import at, make_transaction


def area_under_curve(scores_df, scenario: Scenario) -> float:
    labels_df = Bank(scenario.spark, scenario.folder).verdicts
    labelled_pdf = (
        scores_df.join(labels_df, "trans_id").select("score", "is_fraud").toPandas()
    )
    n_pos = labelled_pdf.is_fraud.sum()
    n_neg = (~labelled_pdf.is_fraud).sum()
    u_statistic = (
        labelled_pdf.score.rank()[labelled_pdf.is_fraud].sum() - n_pos * (n_pos + 1) / 2
    )
    return u_statistic / (n_pos * n_neg)


@pytest.fixture
def variants(spark, messy, messy_tables, tmp_path):
    """Return a factory that builds the messy scenario and a copy with table overrides."""

    def build(overrides: dict[str, list[tuple]]) -> tuple[Scenario, Scenario]:
        changed = Scenario(
            "changed", spark, write_tables(tmp_path, messy_tables | overrides)
        )
        return Scenario("messy", spark, messy.folder), changed

    return build


def test_active_card_estimates_are_within_three_percent(large, messy, empty):
    def check(scenario):
        exact = {
            row[:2]: row[2:] for row in scenario.sql(analytics_sql.EXACT_ACTIVE_CARDS)
        }
        estimates = collect_rows(scenario.run(analytics.approx_active_cards))
        assert_same_rows([row[:2] for row in estimates], exact)
        for row in estimates:
            assert row[2:] == pytest.approx(exact[row[:2]], rel=0.03, abs=1)

    check_scenarios([large, messy, empty], check)


def test_quantiles_are_within_rank_tolerance(large, messy, empty):
    def check(scenario):
        exact = {row[:2]: row[2] for row in scenario.sql(analytics_sql.SORTED_AMOUNTS)}
        estimates = collect_rows(scenario.run(analytics.approx_amount_quantiles))
        assert_same_rows(
            [row[:3] for row in estimates], [(*k, len(v)) for k, v in exact.items()]
        )
        for day, operation_type, count, *quantiles in estimates:
            for probability, amount in zip((0.5, 0.95, 0.99), quantiles):
                amounts = exact[day, operation_type]
                tolerance = 0.0001 * count + 1
                min_rank = bisect_left(amounts, amount) + 1
                max_rank = bisect_right(amounts, amount)
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= probability * count
                    <= max_rank + tolerance
                )

    check_scenarios([large, messy, empty], check)


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    amounts = [
        Decimal("9999999999999999.99"),
        Decimal("-881596665146095.65"),
        Decimal("0.07"),
    ]
    rows = [
        make_transaction("1", at("10:00:00"), kind=str(amount), amount=amount)
        for amount in amounts
    ]
    assert_same_rows(
        estimate_amount_quantiles(table(spark, TRANSACTIONS, rows)).select("p99"),
        zip(amounts),
    )


def test_quantiles_rank_amounts_that_are_equal_as_doubles(spark):
    amounts = [Decimal(f"9500000000000000.{cents:02}") for cents in range(100)]
    df = table(
        spark,
        TRANSACTIONS,
        [make_transaction("1", at("10:00:00"), amount=a) for a in amounts],
    )
    assert collect_rows(estimate_amount_quantiles(df))[0][3:] == (
        amounts[49],
        amounts[94],
        amounts[98],
    )


def test_blacklist_screen_has_no_false_negatives_and_few_false_positives(
    large, messy, empty
):
    def check(scenario):
        candidates = {
            row[:2]: row[2] for row in scenario.sql(analytics_sql.SCREENED_CLIENTS)
        }
        blacklisted = {
            candidate
            for candidate, is_blacklisted in candidates.items()
            if is_blacklisted
        }
        flagged = collect_rows(scenario.run(analytics.approx_blacklist_screen))
        assert len(flagged) == len(set(flagged))
        assert blacklisted <= set(flagged) <= set(candidates)
        assert len(flagged) - len(blacklisted) <= 0.004 * len(candidates) + 2

    check_scenarios([large, messy, empty], check)


def test_fraud_score_has_high_auc_on_held_out_labels(large):
    assert area_under_curve(large.run(learning.fraud_score_model), large) > 0.9


def test_every_held_out_id_is_scored_even_without_labels(
    messy, messy_tables, empty, variants
):
    held_out_ids = {
        row[0]
        for row in messy_tables[TRANSACTIONS]
        if row[0] and row[1] and row[1] >= CUTOFF
    }

    def check(scenario):
        scores = collect_rows(scenario.run(learning.fraud_score_model))
        assert sorted(row[0] for row in scores) == (
            [] if scenario is empty else sorted(held_out_ids)
        )
        assert all(0 <= score <= 1 for _, score in scores)

    check_scenarios([messy, empty, variants({FRAUD_REVIEWS: []})[1]], check)


def test_future_labels_do_not_leak_into_fraud_score(messy_tables, variants):
    flipped_reviews = [
        (trans_id, time, is_fraud != (time >= CUTOFF))
        for trans_id, time, is_fraud in messy_tables[FRAUD_REVIEWS]
    ]
    assert_same_rows(
        *[
            s.run(learning.fraud_score_model)
            for s in variants({FRAUD_REVIEWS: flipped_reviews})
        ]
    )


def test_anomaly_scores_detect_fraud_without_labels(large):
    assert area_under_curve(large.run(learning.transaction_anomaly_scores), large) > 0.8


def test_each_transaction_with_date_and_card_gets_one_finite_anomaly_score(scenarios):
    def check(scenario):
        scores_df = scenario.run(learning.transaction_anomaly_scores)
        rows = collect_rows(
            scores_df.select("trans_id", "trans_date", "card_num", "score")
        )
        transactions = scenario.sql(f"FROM {TRANSACTIONS}")
        assert_same_rows(
            [row[:3] for row in rows],
            [r[:3] for r in transactions if None not in r[1:3]],
        )
        assert all(0 <= row[3] < float("inf") for row in rows)

    check_scenarios(scenarios, check)


def test_segments_are_compact_and_converged(large):
    cards_pdf = large.run(learning.card_behaviour_segments).toPandas()
    scaled_features = (
        cards_pdf[[*SEGMENT_FEATURES]] - cards_pdf[[*SEGMENT_FEATURES]].mean()
    ) / cards_pdf[[*SEGMENT_FEATURES]].std(ddof=0)
    centroids = scaled_features.groupby(cards_pdf.segment).mean()
    sq_distances = pd.DataFrame(
        {
            segment: ((scaled_features - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assigned_sq_distances = sq_distances.to_numpy()[
        np.arange(len(cards_pdf)), cards_pdf.segment
    ]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert assigned_sq_distances.sum() < 0.45 * (scaled_features**2).to_numpy().sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() > 0.98


def test_segment_features_match_sql_for_every_card(scenarios):
    def check(scenario):
        features_df = scenario.run(learning.card_behaviour_segments).drop("segment")
        assert_same_rows(features_df, scenario.sql(learning_sql.CARD_FEATURES))

    check_scenarios(scenarios, check)


def test_cards_with_identical_features_share_a_segment(spark):
    rows = [make_transaction("1", None, card, amount=None) for card in "abc"]
    assert (
        segment_cards(table(spark, TRANSACTIONS, rows))
        .select("segment")
        .distinct()
        .count()
        == 1
    )


def test_forecast_beats_seasonal_naive_baseline(large, messy, empty):
    def check(scenario):
        daily_cash = {row[:2]: row[2] for row in scenario.sql(learning_sql.DAILY_CASH)}
        cities = {city for city, day in daily_cash if day < CUTOFF.date()}
        forecast_keys = [
            (city, CUTOFF.date() + timedelta(n)) for city in cities for n in range(7)
        ]
        rows = collect_rows(scenario.run(learning.city_cash_forecast))
        assert_same_rows(
            [row[:3] for row in rows],
            [(*key, daily_cash.get(key, 0)) for key in forecast_keys],
        )
        assert all(0 <= row[3] < float("inf") for row in rows)
        if scenario is large:
            baseline_error = sum(
                abs(actual - daily_cash.get((city, day - timedelta(7)), 0))
                for city, day, actual, _ in rows
            )
            assert (
                sum(abs(float(actual) - forecast) for *_, actual, forecast in rows)
                < baseline_error
            )

    check_scenarios([large, messy, empty], check)


def test_forecast_trains_without_recent_history(spark):
    today, daily_amount = CUTOFF.date(), Decimal(500)
    rows = [
        ("City", today - timedelta(days_ago), 5, daily_amount)
        for days_ago in range(60, 110)
    ]
    schema = "terminal_city string, day date, withdrawals long, cash decimal(38,2)"
    forecast_df = forecast_cash(spark.createDataFrame(rows, schema), today)
    assert_same_rows(forecast_df.select("forecast_amt"), [(500.0,)] * 7)


def test_future_transactions_do_not_leak_into_forecast(messy_tables, variants):
    training_rows = [
        row for row in messy_tables[TRANSACTIONS] if row[1] and row[1] < CUTOFF
    ]
    forecasts = [
        s.run(learning.city_cash_forecast)
        for s in variants({TRANSACTIONS: training_rows})
    ]
    assert_same_rows(*[forecast_df.drop("actual_amt") for forecast_df in forecasts])
