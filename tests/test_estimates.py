"""Tests comparing sketches with exact results, and models with held-out outcomes and simple baselines."""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit, to_date, when

from starmart.analytics import activity, customers
from starmart.models import (
    anomalies,
    forecast,
    jobs,
    propensity,
    recommendations,
    segments,
)
from starmart.plans.mart import Mart, StoredMart
from starmart.plans.warehouse import build_warehouse
from starmart.sources.store import Store
from starmart.sources.tables import DataFolder
from tests.compare import assert_same_rows, run_reference_query, collect_sorted_rows
from tests.samples import account, bucket, customer, make_trade, write_tables

KEY = "customer_natural_key"


@pytest.fixture(scope="module")
def mart(spark, data_root) -> StoredMart:
    return StoredMart(
        build_warehouse(Store(spark), DataFolder(spark, data_root / "sf0.01"))
    )


@pytest.fixture(scope="module")
def trades(data_root) -> pd.DataFrame:
    return run_reference_query("trades", data_root / "sf0.01").to_pandas()


@pytest.fixture(scope="module")
def buys(trades) -> pd.DataFrame:
    return trades[(trades.transaction_code == "buy") & trades.symbol.notna()]


@dataclass
class Tables(Mart):
    customers: DataFrame = None
    accounts: DataFrame = None
    trades: DataFrame = None


def get_mart_as_of(mart: Mart, cutoff: date) -> Mart:
    """Return the mart with only the trades before ``cutoff``, repartitioned to vary the row layout."""
    return Tables(
        mart.customers,
        mart.accounts,
        mart.trades.where(to_date("transaction_date") < cutoff).repartition(3),
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_approx_distinct_traders_are_within_tolerance(mart, trades):
    result = activity.approx_distinct_traders(mart.trades).collect()
    by_symbol = dict(
        list(trades.assign(year=trades.transaction_date.dt.year).groupby("symbol"))
    )
    assert len(result) == sum(group.year.nunique() for group in by_symbol.values())
    for row in result:
        years = by_symbol[row.symbol].year.to_numpy()
        traders = by_symbol[row.symbol].customer_id.to_numpy()
        assert row.fact_count == (years == row.year).sum()
        assert row.traders == pytest.approx(
            len(set(traders[years == row.year])), rel=0.05, abs=1
        )
        assert row.traders_to_date == pytest.approx(
            len(set(traders[years <= row.year])), rel=0.05, abs=1
        )


def test_approx_amount_quantiles_are_within_rank_tolerance(mart, trades):
    groups = (
        trades[trades.transaction_code.isin(["buy", "sell"])]
        .groupby(["symbol", "transaction_code"])
        .amount
    )
    result = activity.approx_amount_quantiles(mart.trades).collect()
    assert len(result) == groups.ngroups
    for row in result:
        amounts = np.sort(groups.get_group((row.symbol, row.transaction_code)))
        assert row.fact_count == len(amounts)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(amounts == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(amounts)).min()
                <= 0.002 * len(amounts) + 1
            )


def test_portfolio_peers_have_near_optimal_jaccard_similarity(mart, buys):
    ownership = (pd.crosstab(buys[KEY], buys.symbol) > 0).astype(int)
    ownership = ownership[ownership.sum(axis=1) >= 5]
    shared = ownership @ ownership.T
    sizes = ownership.sum(axis=1).to_numpy()
    similarity = shared / (sizes[:, None] + sizes - shared) - np.eye(len(sizes))
    result = to_pandas(customers.similar_portfolios(mart)).set_index(KEY)
    for key, row in result.iterrows():
        assert (row.shared_symbols, row.similarity) == (
            shared.at[key, row.peer_key],
            similarity.at[key, row.peer_key],
        )
    max_similarity = similarity.max()[lambda values: values >= 0.4]
    assert result.similarity.min() >= 0.3
    assert (
        result.similarity.reindex(max_similarity.index) >= max_similarity - 0.1
    ).mean() >= 0.95


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(mart, trades):
    result = to_pandas(segments.customer_segments(mart)).set_index(KEY).sort_index()
    by_customer = trades.assign(
        size=trades.amount.abs(), buy=trades.transaction_code == "buy"
    ).groupby(KEY)
    features = np.column_stack(
        [
            np.log1p(by_customer.size()),
            np.log1p(by_customer["size"].mean()),
            by_customer.buy.mean(),
        ]
    )
    np.testing.assert_allclose(result[list(segments.FEATURE_COLUMNS)], features)
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    def run_kmeans(seed: int) -> np.ndarray:
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(100):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        return labels

    assert set(result.segment) == {0, 1, 2, 3}
    assert compute_inertia(result.segment.to_numpy()) <= 1.1 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(10)
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 4])
def test_identical_customers_share_a_segment_and_no_segment_is_empty(
    spark, tmp_path, distinct_points
):
    amounts = ["1"] * 60 + [str(10**power) for power in range(1, distinct_points)]
    data_dir = write_tables(
        tmp_path,
        customer_docs=[customer(f"u{n}", "Made Up", [n]) for n in range(len(amounts))],
        account_docs=[account(n) for n in range(len(amounts))],
        transaction_docs=[
            bucket(n, make_trade(amount=amount)) for n, amount in enumerate(amounts)
        ],
    )
    pairs = collect_sorted_rows(
        jobs.customer_segments(spark, data_dir)
        .select("segment", "trade_size")
        .distinct()
    )
    assert [segment for segment, _ in pairs] == list(range(distinct_points))


def test_recommendations_beat_popularity_baseline_without_leakage(mart, buys):
    result = recommendations.symbol_recommendations(mart)
    train = buys[buys.transaction_date < "2023-01-01"]
    holdout = buys[buys.transaction_date >= "2023-01-01"]
    owned = train.groupby(KEY).symbol.agg(set)
    holdout_pairs = set(zip(holdout[KEY], holdout.symbol))
    popular = (
        train.groupby("symbol")[KEY]
        .nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    recs = to_pandas(result).sort_values("place")
    assert set(recs[KEY]) == set(owned.index)
    for key, customer_recs in recs.groupby(KEY):
        assert (
            list(customer_recs.place) == [1, 2, 3, 4, 5]
            and customer_recs.score.is_monotonic_decreasing
        )
        assert len(set(customer_recs.symbol) & set(popular) - owned[key]) == 5
    baseline = {
        (key, symbol)
        for key, symbols in owned.items()
        for symbol in popular[~popular.isin(symbols)][:5]
    }
    assert (
        len(set(zip(recs[KEY], recs.symbol)) & holdout_pairs)
        > 1.3 * len(baseline & holdout_pairs)
        > 100
    )

    as_of_result = recommendations.symbol_recommendations(
        get_mart_as_of(mart, date(2023, 1, 1))
    )
    assert_same_rows(collect_sorted_rows(as_of_result), collect_sorted_rows(result))


def test_inactivity_risk_meets_auc_threshold_without_leakage(mart, trades):
    cutoff = pd.Timestamp("2024-05-17")
    result = to_pandas(propensity.inactivity_risk(mart)).set_index(KEY).sort_index()
    past_dates = trades[trades.transaction_date < cutoff].groupby(KEY).transaction_date
    holdout = trades[
        trades.transaction_date.between(
            cutoff, cutoff + pd.Timedelta(days=365), inclusive="left"
        )
    ]
    assert result.past_facts.to_dict() == past_dates.size().to_dict()
    assert (
        result.idle_days.to_dict()
        == (cutoff - past_dates.max().dt.normalize()).dt.days.to_dict()
    )
    assert (result.went_inactive == ~result.index.isin(holdout[KEY])).all()

    labels = result.went_inactive
    assert result.risk.between(0, 1).all()
    assert roc_auc(labels, result.risk) >= roc_auc(labels, result.idle_days) - 0.02
    as_of_result = (
        to_pandas(propensity.inactivity_risk(get_mart_as_of(mart, cutoff.date())))
        .set_index(KEY)
        .sort_index()
    )
    np.testing.assert_allclose(as_of_result.risk, result.risk)


def test_gold_propensity_meets_auc_threshold_without_target_leakage(mart):
    result = to_pandas(propensity.gold_propensity(mart)).set_index(KEY).sort_index()
    labelled = result.dropna(subset="is_gold")
    assert (
        len(result) == mart.customers.count() and result.propensity.between(0, 1).all()
    )
    baseline_auc = roc_auc(labelled.is_gold, labelled.mean_limit)
    assert roc_auc(labelled.is_gold, labelled.propensity) >= baseline_auc - 0.03

    demoted_key = labelled.index[labelled.is_gold.astype(bool)][0]
    tier = when(col(KEY) == demoted_key, "Jade").otherwise(col("tier"))
    modified_mart = Tables(
        mart.customers.withColumn("tier", tier), mart.accounts, mart.trades
    )
    rescored = (
        to_pandas(propensity.gold_propensity(modified_mart))
        .set_index(KEY)
        .sort_index()
        .propensity
    )
    assert rescored[demoted_key] == pytest.approx(
        result.propensity[demoted_key], abs=1e-9
    )
    assert not np.allclose(rescored, result.propensity)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(mart, trades):
    result = to_pandas(forecast.volume_forecast(mart.trades)).sort_values(
        ["symbol", "month_start"]
    )
    counts = (
        trades.groupby(["symbol", trades.transaction_date.dt.to_period("M")])
        .size()
        .to_dict()
    )
    known_symbols = sorted(
        trades[trades.transaction_date < "2024-05-01"].symbol.dropna().unique()
    )
    assert list(result.drop(columns="forecast_count").itertuples(index=False)) == [
        (
            symbol,
            month.start_time.date(),
            counts.get((symbol, month), 0),
            counts.get((symbol, month - 12), 0),
        )
        for symbol in known_symbols
        for month in pd.period_range("2024-05", periods=12, freq="M")
    ]

    def sum_absolute_errors(prediction: pd.Series) -> float:
        return (prediction - result.actual_count).abs().sum()

    assert (result.forecast_count >= 0).all()
    assert sum_absolute_errors(result.forecast_count) < 0.9 * sum_absolute_errors(
        result.last_year_count
    )
    as_of_result = to_pandas(
        forecast.volume_forecast(get_mart_as_of(mart, date(2024, 5, 1)).trades)
    ).sort_values(["symbol", "month_start"])
    np.testing.assert_allclose(as_of_result.forecast_count, result.forecast_count)


@pytest.mark.parametrize("flooded_day", ["2022-09-05", "2024-01-05"])
def test_forecast_beats_seasonal_naive_baseline_despite_duplicate_spike(
    mart, flooded_day
):
    trade_columns = {
        "symbol": lit("amzn"),
        "transaction_date": lit(flooded_day).cast("timestamp_ntz"),
    }
    duplicates_df = mart.trades.sparkSession.range(15_000).withColumns(trade_columns)
    result = to_pandas(
        forecast.volume_forecast(
            mart.trades.unionByName(duplicates_df, allowMissingColumns=True)
        )
    )
    errors = (
        result[["forecast_count", "last_year_count"]]
        .sub(result.actual_count, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_count < 0.9 * errors.last_year_count


@pytest.mark.parametrize("months", [5, 24, 60])
def test_constant_volume_gives_constant_forecast(spark, months):
    month = add_months(lit(date(2024, 4, 1)), -(col("id") % months).cast("int")).cast(
        "timestamp_ntz"
    )
    trades_df = spark.range(20 * months).select(
        lit("kiwi").alias("symbol"), month.alias("transaction_date")
    )
    assert (
        collect_sorted_rows(
            forecast.volume_forecast(trades_df).select("forecast_count")
        )
        == [(20.0,)] * 12
    )


def test_oldest_year_affects_forecast(spark):
    month = add_months(lit(date(2024, 4, 1)), -(col("id") % 108).cast("int"))
    timestamp = (
        when(col("id") < 2160, month)
        .otherwise(lit(date(2015, 6, 1)))
        .cast("timestamp_ntz")
    )
    trades_df = spark.range(5000).select(
        lit("kiwi").alias("symbol"), timestamp.alias("transaction_date")
    )
    forecasts = dict(
        forecast.volume_forecast(trades_df, freak_factor=None)
        .select("month_start", "forecast_count")
        .collect()
    )
    assert forecasts[date(2024, 6, 1)] > 1.5 * forecasts[date(2024, 7, 1)]


def test_every_trading_account_is_ranked(mart, trades):
    ranked = to_pandas(anomalies.account_behaviour_anomalies(mart))
    assert (
        sorted(ranked.account_id) == sorted(trades.account_id.unique())
        and ranked.investigate.mean() < 0.1
    )


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    rng = np.random.default_rng(6)

    def make_random_trade(**overrides) -> dict:
        timestamp = f"2021-{rng.integers(1, 13):02}-{rng.integers(1, 29):02}T{rng.integers(9, 17):02}"
        fields = {
            "amount": str(rng.integers(50, 150)),
            "symbol": str(rng.choice(list("abcdef"))),
            "at": timestamp,
        }
        return make_trade(**fields | overrides)

    histories = [
        [make_random_trade() for _ in range(rng.integers(15, 40))] for _ in range(150)
    ]
    histories[1] = [make_random_trade(amount=str(10 ** (n % 7))) for n in range(25)]
    histories[2] = [
        make_random_trade(at=f"2021-03-03T{9 + n % 8:02}") for n in range(25)
    ]
    histories[3] = [make_random_trade(symbol=f"rare {n % 6}") for n in range(25)]
    data_dir = write_tables(
        tmp_path,
        customer_docs=[customer("desk", "Made Up", range(150))],
        account_docs=[account(n) for n in range(150)],
        transaction_docs=[bucket(n, *history) for n, history in enumerate(histories)],
    )
    result = to_pandas(jobs.account_behaviour_anomalies(spark, data_dir)).sort_values(
        "anomaly_rank"
    )
    assert (
        list(result.anomaly_rank) == list(range(1, 151))
        and result.anomaly_score.is_monotonic_decreasing
    )
    top_reasons = {
        row.account_id: row.main_reason for row in result.head(3).itertuples()
    }
    assert top_reasons == {1: "size_spread", 2: "busiest_day", 3: "symbol_rarity"}
    assert 3 <= result.investigate.sum() <= 6
