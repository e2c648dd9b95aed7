"""Test sketch estimates against exact results, and models against held-out outcomes."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from starkeep.reports import behaviour, estimates, forecast
from starkeep.runtime.frames import create_local_df
from tests.support import connect_duckdb, rows_of

SALES = (
    "fact_sales JOIN dim_date USING (date_key) JOIN dim_customer USING (customer_key)"
)


@pytest.fixture(params=["odd", "sf0.001", "sf0.01", "sf0.1"])
def location(request, data_root, odd_location) -> str:
    return odd_location if request.param == "odd" else str(data_root / request.param)


@pytest.fixture
def sliced(data_root, tmp_path):
    """Return a function that writes the largest sample with `fact_sales` filtered by a SQL predicate."""

    def write_filtered_sample(fact_predicate: str) -> str:
        conn = connect_duckdb(str(data_root / "sf0.1"))
        for table, predicate in {
            "fact_sales": fact_predicate,
            "dim_date": "true",
            "dim_customer": "true",
        }.items():
            conn.sql(f"FROM {table} WHERE {predicate}").write_parquet(
                str(tmp_path / f"{table}.parquet")
            )
        return str(tmp_path)

    return write_filtered_sample


def last_days_predicate(num_days: int) -> str:
    return f"date_key > (SELECT strftime(max(calendar_date) - {num_days}, '%Y%m%d')::BIGINT FROM {SALES})"


def make_purchases_df(spark, purchases: list[tuple]):
    df = create_local_df(
        spark,
        purchases,
        "customer_id bigint, calendar_date date, sales_amount decimal(18,2)",
    )
    return df.selectExpr("*", "1L AS fact_count")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_approx_distinct_customers_within_tolerance(spark, location):
    exact_sql = f"""SELECT sku_number, year_number, count(*), count(DISTINCT customer_id)
                FROM {SALES} JOIN dim_product USING (product_key) GROUP BY CUBE (sku_number, year_number)"""
    expected = {
        row[:2]: row[2:] for row in connect_duckdb(location).sql(exact_sql).fetchall()
    }
    rows = rows_of(estimates.approx_active_customers(spark, location))
    assert len(rows) == len(expected)
    grains = {
        (True, True): "product_year",
        (True, False): "product",
        (False, True): "year",
        (False, False): "total",
    }
    for grain, sku, year, fact_count, customer_count in rows:
        assert (grain, fact_count) == (
            grains[sku is not None, year is not None],
            expected[sku, year][0],
        )
        assert customer_count == pytest.approx(expected[sku, year][1], rel=0.05, abs=2)


def test_approx_quantiles_within_rank_error(spark, location):
    exact_sql = f"SELECT year_number, customer_category_name, list_sort(list(sales_amount)) FROM {SALES} GROUP BY ALL"
    sorted_amounts = {
        row[:2]: row[2] for row in connect_duckdb(location).sql(exact_sql).fetchall()
    }
    rows = rows_of(estimates.approx_amount_quantiles(spark, location))
    assert len(rows) == len(sorted_amounts)
    for year, category, row_count, *quantiles in rows:
        assert row_count == len(sorted_amounts[year, category])
        assert quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(sorted_amounts[year, category], 1)
                if value == amount
            ]
            assert any(
                abs(rank - probability * row_count) <= 0.002 * row_count + 1
                for rank in ranks
            )


def test_approx_hot_keys_within_error_bounds(spark, location):
    exact_sql = """WITH keys AS (SELECT 'customer_id' AS name, customer_id AS key FROM sales_orders
                             UNION ALL SELECT 'salesperson_person_id', salesperson_person_id FROM sales_orders
                             UNION ALL SELECT 'stock_item_id', stock_item_id FROM order_lines)
               SELECT name, key, count(*), sum(count(*)) OVER (PARTITION BY name)
               FROM keys WHERE key IS NOT NULL GROUP BY name, key"""
    expected = {
        row[:2]: row[2:] for row in connect_duckdb(location).sql(exact_sql).fetchall()
    }
    actual = {
        row[:2]: row[2:] for row in rows_of(estimates.approx_hot_keys(spark, location))
    }
    assert actual.keys() >= {
        key
        for key, (count, total_rows) in expected.items()
        if count >= 0.01 * total_rows
    }
    for key, (estimate, total_rows) in actual.items():
        assert total_rows == expected[key][1]
        assert (
            expected[key][0] >= 0.005 * total_rows >= abs(estimate - expected[key][0])
        )


def test_forecast_beats_the_mean(spark, location):
    baseline_sql = f"""WITH sales AS (SELECT * FROM {SALES}), cutoff AS (SELECT max(calendar_date) - 56 FROM sales)
                SELECT customer_category_name,
                       count(*) / (SELECT count(*) FROM dim_date WHERE calendar_date <= (FROM cutoff)),
                       (SELECT count(*) FROM dim_date WHERE calendar_date > (FROM cutoff)), (SELECT count(*) FROM sales)
                FROM sales WHERE calendar_date <= (FROM cutoff) GROUP BY 1"""
    baselines = {
        row[0]: row[1:] for row in connect_duckdb(location).sql(baseline_sql).fetchall()
    }
    _, horizon_days, fact_count = next(iter(baselines.values()))
    rows = rows_of(forecast.daily_volume_forecast(spark, location))
    assert len(rows) == len({row[:2] for row in rows}) == len(baselines) * horizon_days
    assert all(0 <= predicted < float("inf") for *_, predicted in rows)
    holdout = [
        (actual, predicted, baselines[name][0])
        for name, _, actual, predicted in rows
        if actual is not None
    ]
    model_sse, baseline_sse = (
        sum((row[0] - row[column]) ** 2 for row in holdout) for column in (1, 2)
    )
    assert model_sse / baseline_sse <= (0.5 if fact_count >= 100_000 else 1.25)


@pytest.mark.parametrize(
    "facts",
    [
        "date_key <= 20230131",
        "date_key <= 20230615",
        last_days_predicate(65),
        last_days_predicate(365),
    ],
)
def test_forecast_beats_the_mean_after_a_rename_and_on_short_histories(
    spark, sliced, facts
):
    test_forecast_beats_the_mean(spark, sliced(facts))


def test_forecast_captures_weekly_seasonality_without_holdout_leakage(spark):
    days = [date(2023, 1, 2) + timedelta(offset) for offset in range(300)]
    calendar_df = create_local_df(spark, [(day,) for day in days], "calendar_date date")

    def run_forecast(spike_days: list[date]) -> list[tuple]:
        volumes = [
            (40 if day.weekday() < 5 else 4) * (100 if day in spike_days else 1)
            for day in days[:200]
        ]
        rows = [("a", day, volume) for day, volume in zip(days, volumes, strict=False)]
        daily_df = create_local_df(
            spark, rows, "series string, calendar_date date, lines bigint"
        )
        return rows_of(
            forecast.forecast_volume(daily_df, calendar_df),
            "calendar_date",
            "predicted_lines",
        )

    predicted = run_forecast(spike_days=[])
    assert predicted == run_forecast(spike_days=days[144:])
    assert (
        max(line_count for _, line_count in run_forecast(spike_days=[days[100]])[:56])
        < 60
    )
    assert predicted == [
        (day, pytest.approx(40 if day.weekday() < 5 else 4, abs=1.5))
        for day in days[144:]
    ]


def test_segments_are_compact_and_stable(spark, location):
    rfm_sql = f"""SELECT customer_id, (SELECT max(calendar_date) FROM {SALES}) - max(calendar_date),
                       count(*), sum(sales_amount)
                FROM {SALES} GROUP BY 1 ORDER BY 1"""
    rows = rows_of(behaviour.customer_segments(spark, location))
    assert [row[:4] for row in rows] == connect_duckdb(location).sql(rfm_sql).fetchall()

    rows.sort(key=lambda row: (row[3], row[0]))
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    sales_quintile_sse = sum(
        ((group - group.mean(axis=0)) ** 2).sum()
        for group in np.array_split(features, 5)
    )
    assert ((features - centroids[segments]) ** 2).sum() <= sales_quintile_sse


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_segment_count_with_mostly_identical_customers(spark, distinct):
    purchases = [
        (i, date(2024, 1, 1), Decimal(10**i if i < distinct else 1)) for i in range(300)
    ]
    segments_df = behaviour.segment_customers(make_purchases_df(spark, purchases))
    assert segments_df.select("segment").distinct().count() == distinct


def test_repeat_scores_rank_and_are_calibrated(spark, location):
    exact_sql = f"""WITH cutoff AS (SELECT max(calendar_date) - 90 FROM {SALES})
                SELECT customer_id, count(*) FILTER (calendar_date <= (FROM cutoff)) AS n,
                       max(calendar_date) > (FROM cutoff)
                FROM {SALES} GROUP BY 1 HAVING n > 0 ORDER BY 1"""
    rows = rows_of(behaviour.repeat_purchase_scores(spark, location))
    assert [row[:3] for row in rows] == connect_duckdb(location).sql(
        exact_sql
    ).fetchall()
    scored = pd.DataFrame(rows, columns=["customer", "facts", "bought", "score"])
    assert scored.score.between(0, 1).all()
    if len(scored) >= 500:
        assert (
            area_under_roc(scored.score, scored.bought)
            >= area_under_roc(scored.facts, scored.bought) - 0.03
        )
        assert scored.score.mean() == pytest.approx(scored.bought.mean(), abs=0.1)


@pytest.mark.parametrize("days", [120, 175, 200, 365])
def test_repeat_scores_rank_and_are_calibrated_on_short_histories(spark, sliced, days):
    test_repeat_scores_rank_and_are_calibrated(spark, sliced(last_days_predicate(days)))


def test_repeat_scores_follow_purchase_rate_with_single_class_labels(spark):
    today = date(2024, 12, 31)
    purchase_ages = [(1, 0), (1, 90), (1, 91), (1, 99), (2, 90), (2, 99)]
    df = make_purchases_df(
        spark,
        [
            (customer, today - timedelta(age), Decimal(1))
            for customer, age in purchase_ages
        ],
    )
    (_, frequent_score), (_, infrequent_score) = rows_of(
        behaviour.score_repeat_purchases(df), "customer_id", "score"
    )
    assert 0 < infrequent_score < frequent_score < 1


def test_repeat_scores_have_no_label_leakage(spark):
    today = date(2024, 12, 31)
    history = [
        (i, today - timedelta(90 + i * step % 300), Decimal(1))
        for i in range(60)
        for step in (7, 11)
    ]

    def compute_scores(buyer_ids: range) -> list[float]:
        df = make_purchases_df(
            spark, history + [(i, today, Decimal(1)) for i in buyer_ids]
        )
        return [
            row[1]
            for row in rows_of(
                behaviour.score_repeat_purchases(df), "customer_id", "score"
            )
        ]

    assert compute_scores(range(5)) == pytest.approx(compute_scores(range(20, 70)))


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_active_customers,
        estimates.approx_amount_quantiles,
        estimates.approx_hot_keys,
        forecast.daily_volume_forecast,
        behaviour.customer_segments,
        behaviour.repeat_purchase_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_location, job):
    assert rows_of(job(spark, empty_location)) == []
