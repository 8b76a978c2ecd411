"""Tests that evaluate the models on held-out data."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from paymart import schema
from paymart.analytics.operations import compute_settlement_latencies
from paymart.functions.times import days_between
from paymart.models import anomalies, blocking, forecast, queries, segments, settlement
from paymart.sources.snapshot import Snapshot, read_events, read_facts
from tests.rows import (
    at,
    collect_multiset,
    make_event,
    make_df,
    collect_sorted,
    october,
)


@pytest.fixture(scope="module")
def history(data_dir) -> str:
    """Return the path to a snapshot large enough for meaningful accuracy metrics."""
    return str(data_dir / "sf0.1")


def make_fact(
    txn_id: int,
    status: str | None,
    offset_seconds: float = 0,
    sender: int = 1,
    amount: int = 5,
):
    """Build a fact row for a transaction, timestamped `offset_seconds` after `started(txn_id)`."""
    event_time = started(txn_id) + timedelta(seconds=offset_seconds)
    return (
        txn_id,
        txn_id,
        sender,
        txn_id % 2,
        1,
        1,
        event_time,
        amount,
        status,
        event_time,
        "test",
    )


def started(txn_id: int) -> datetime:
    return at("03 09:00") if txn_id < 100 else at("10 09:00")


def test_blocking_model_meets_auc_threshold_and_is_calibrated(spark, history, tmp_path):
    events_df = read_events(spark, history)
    predictions_df, metrics = blocking.predict_blocking(
        events_df, october(25), str(tmp_path / "model")
    )
    predictions_pdf = predictions_df.toPandas()
    was_blocked = predictions_pdf.was_blocked
    mean_negatives_outranked = (
        predictions_pdf.block_probability.rank()[was_blocked].mean()
        - (was_blocked.sum() + 1) / 2
    )
    area_under_roc = mean_negatives_outranked / (~was_blocked).sum()
    assert area_under_roc >= 0.72
    assert predictions_pdf.block_probability.mean() == pytest.approx(
        was_blocked.mean(), abs=0.03
    )
    assert metrics.area_under_roc == pytest.approx(area_under_roc, abs=0.005)


def test_blocking_score_uses_only_queued_event_and_handles_unseen_categories(
    spark, tmp_path
):
    train_events = [
        make_event(f"op-{n}", "queued", "01 09:00", type=f"type-{n % 2}")
        for n in range(20)
    ]
    train_events += [make_event(f"op-{n}", "blocked", None) for n in (0, 2, 4, 6, 7)]
    unseen_values = {"country": "", "type": "new", "currency": 999, "amount": -(2**63)}
    holdout_events = [
        make_event(operation_id, "queued", "09 09:00", **unseen_values)
        for operation_id in ("x", "y")
    ]
    events_df = make_df(
        spark, [*train_events, *holdout_events, make_event("x", "blocked", "09 09:01")]
    )
    predictions_df, _ = blocking.predict_blocking(
        events_df, october(5), str(tmp_path / "model")
    )
    (_, x_blocked, x_score), (_, y_blocked, y_score) = collect_sorted(predictions_df)
    assert (x_blocked, y_blocked) == (True, False)
    assert 0 <= x_score == y_score <= 1


@pytest.mark.parametrize(("outcome", "probability"), [("done", 0.0), ("blocked", 1.0)])
def test_blocking_model_handles_single_class_training_data(
    spark, tmp_path, outcome, probability
):
    train_events = [
        make_event("old", status, "01 09:00") for status in ("queued", outcome)
    ]
    events_df = make_df(spark, [*train_events, make_event("new", "queued", "09 09:00")])
    predictions_df, _ = blocking.predict_blocking(
        events_df, october(5), str(tmp_path / "model")
    )
    assert collect_sorted(predictions_df) == [("new", False, probability)]


def test_settlement_model_halves_mse_of_mean_baseline(spark, history):
    transactions_df = Snapshot(spark, history).read(schema.TRANSACTIONS)
    latencies_df = compute_settlement_latencies(
        transactions_df, read_facts(spark, history)
    )
    train_df = latencies_df.where("trans_start_ts < '2022-09-22'")
    training_mean = train_df.agg(F.avg(F.log1p(F.col("latency") / 1e6))).first()[0]
    predictions_pdf = queries.settlement_time_model(spark, history).toPandas()
    actual = np.log1p(predictions_pdf.actual_seconds)
    predicted = np.log1p(predictions_pdf.predicted_seconds)
    assert (
        len(predictions_pdf) > 500
        and np.isfinite(predicted).all()
        and (predicted >= 0).all()
    )
    assert (
        np.mean((actual - predicted) ** 2) <= np.mean((actual - training_mean) ** 2) / 2
    )


def test_settlement_model_learns_latency_per_type_from_first_completions(
    spark, tmp_path
):
    type_by_txn = {txn_id: txn_id % 2 for txn_id in range(102)} | {
        102: 7,
        103: 0,
        104: 0,
    }
    transactions = [
        (n, f"op-{n}", type_id, started(n), started(n), "test")
        for n, type_id in type_by_txn.items()
    ]
    facts = [
        make_fact(txn_id, "done", 3000 if txn_id % 2 else 2.5) for txn_id in range(103)
    ]
    facts += [
        make_fact(100, "done", 9999),
        make_fact(103, "done", -1),
        make_fact(104, None),
    ]
    inputs = make_df(spark, transactions, schema.TRANSACTIONS), make_df(
        spark, facts, schema.FACTS
    )
    predictions_df = settlement.predict_settlement(
        *inputs, october(5), str(tmp_path / "model")
    )
    fast_row, slow_row, unseen_type_row = collect_sorted(predictions_df)
    assert fast_row == (100, 2.5, pytest.approx(2.5, rel=0.05))
    assert slow_row == (101, 3000, pytest.approx(3000, rel=0.05))
    assert unseen_type_row[0] == 102 and fast_row[2] < unseen_type_row[2] < slow_row[2]


def test_settlement_model_handles_single_training_row(spark, tmp_path):
    transactions = [(n, f"op-{n}", n, started(n), started(n), "test") for n in (1, 100)]
    facts = [make_fact(1, "done", 60), make_fact(100, "done", 0)]
    inputs = make_df(spark, transactions, schema.TRANSACTIONS), make_df(
        spark, facts, schema.FACTS
    )
    predictions_df = settlement.predict_settlement(
        *inputs, october(5), str(tmp_path / "model")
    )
    assert collect_sorted(predictions_df) == [(100, 0, pytest.approx(60))]


def test_two_sender_profiles_produce_two_segments(spark):
    facts = [make_fact(n, "done", sender=n, amount=10 ** (n % 2)) for n in range(6)]
    segments_df = segments.segment_senders(make_df(spark, facts, schema.FACTS))
    assert (
        len(collect_multiset(segments_df, "mean_size", "segment"))
        == len(collect_multiset(segments_df, "segment"))
        == 2
    )


def test_senders_with_identical_features_share_one_segment(spark):
    facts = [
        make_fact(n, "done", sender=n // 3, amount=5 if n % 2 else -5) for n in range(6)
    ]
    actual = collect_sorted(
        segments.segment_senders(
            make_df(spark, [*facts, make_fact(9, None)], schema.FACTS)
        )
    )
    assert actual == [(0, 3, 2, 5.0, 0), (1, 3, 2, 5.0, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_five_segments_explain_most_of_the_variance(spark, data_dir, scale):
    senders_pdf = queries.account_segments(spark, str(data_dir / scale)).toPandas()
    log_features = np.log1p(
        senders_pdf[list(segments.CLUSTERING_FEATURES)].to_numpy(dtype=float)
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    labels = senders_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled_features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.4 * (scaled_features**2).sum()
    )


def test_forecast_outperforms_per_currency_mean_baseline(spark, history):
    train_df = forecast.compute_daily_volumes(read_events(spark, history))
    train_df = train_df.where(F.col("day").between(october(1), october(26)))
    totals = dict(collect_sorted(train_df.groupBy("currency_code").sum("volume")))
    forecast_pdf = queries.volume_forecast(spark, history).toPandas()
    assert len(forecast_pdf) == 7 * len(totals)
    baseline_error = (
        (forecast_pdf.currency_code.map(totals) / 26 - forecast_pdf.actual_volume)
        .abs()
        .sum()
    )
    assert (
        forecast_pdf.forecast_volume - forecast_pdf.actual_volume
    ).abs().sum() < baseline_error


def test_holdout_events_do_not_leak_into_forecast(spark):
    train_events = [
        make_event(f"op-{n}", "done", f"0{n % 7 + 1} 09:00") for n in range(30)
    ]
    holdout_events = [
        make_event("x", "done", "09 09:00"),
        make_event("y", "done", "09 09:00", currency=410),
    ]
    without_holdout, with_holdout = (
        collect_sorted(
            forecast.forecast_volumes(make_df(spark, events), october(1), october(7))
        )
        for events in (train_events, train_events + holdout_events)
    )
    assert [row[3] for row in with_holdout] == pytest.approx(
        [row[3] for row in without_holdout]
    )
    assert [row[2] for row in with_holdout] == [0, 1, 0, 0, 0, 0, 0]


def test_forecast_extrapolates_trend_and_weekly_seasonality_despite_missing_day():
    def expected_volume(day: date) -> float:
        return (500 if day.weekday() > 4 else 1000) * 1.01 ** (day - october(1)).days

    observed_volumes = {
        day: expected_volume(day)
        for day in days_between(october(1), october(21))
        if day.day != 9
    }
    forecast_days = [october(22) + timedelta(days=offset) for offset in range(7)]
    assert forecast.project_totals(observed_volumes, forecast_days) == pytest.approx(
        [expected_volume(day) for day in forecast_days]
    )


def test_sender_deviating_from_baseline_ranks_above_erratic_sender(spark, as_if_large):
    def make_queued_event(sender, day, time_of_day="09:00", **overrides):
        return make_event(
            f"{sender}-{day}",
            "queued",
            f"{day:02} {time_of_day}",
            sender=sender,
            **overrides,
        )

    baseline_events = [
        make_queued_event(sender, day)
        for sender in range(1, 13)
        for day in range(1, 11)
    ]
    erratic_events = [
        make_queued_event(20, day, receiver=day, country=f"land-{day}")
        for day in range(1, 12)
    ]
    last_day_events = [make_queued_event(sender, 11) for sender in range(2, 14)]
    last_day_events.append(
        make_queued_event(1, 11, "03:00", receiver=99, country="abroad", amount=10**6)
    )
    invalid_events = [
        make_queued_event(0, 11),
        make_queued_event(2, 11, country=None),
        make_event("no time", "queued", None),
    ]
    scores_df = anomalies.compute_anomaly_scores(
        make_df(
            spark,
            baseline_events + erratic_events + last_day_events * 2 + invalid_events,
        )
    )
    scores_df = scores_df.where(F.col("activity_date") == october(11))
    top_row, *other_rows = collect_sorted(
        scores_df, "rank_in_day", "account_number", "score"
    )
    assert top_row == (1, 1, pytest.approx(4 * np.log(11)))
    assert other_rows[0] == (2, 20, pytest.approx(2 * np.log(2)))
    assert other_rows[1:] == [(sender + 1, sender, 0) for sender in range(2, 14)]
