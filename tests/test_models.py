"""Test statistical models against exact NumPy solutions where possible, otherwise holdout data."""

import shutil
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from ordertrail.ml import effects, forecast, segments, themes
from ordertrail.plans import predictions
from ordertrail.plans.inputs import create_reader
from ordertrail.session import create_local_dataframe
from ordertrail.warehouse.models import STAGES
from ordertrail.warehouse.staging import build_delivery_stages
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_customer,
    fetch_sql_rows,
    make_df,
    order,
    review,
)

CUTOFF = predictions.TRAINING_CUTOFF


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize(
    ("folder", "minimum"), [("sample_dir", 0.65), ("large_sample_dir", 0.7)]
)
def test_late_delivery_model_meets_minimum_auc(spark, request, folder, minimum):
    scored = to_pandas(
        predictions.late_delivery_model(spark, request.getfixturevalue(folder))
    )
    labeled = scored.dropna()
    assert scored.late_probability.between(0, 1).all()
    assert (
        area_under_roc(labeled.late_probability, labeled.is_late.astype(bool))
        >= minimum
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_delivery_estimates_beat_median_baseline_and_meet_coverage(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    [(median,)] = fetch_sql_rows(
        data_dir,
        f"""-- uses: delivery_stages
        SELECT median(total_delivery_days) FROM delivery_stages
        WHERE order_purchase_at < '{CUTOFF}' AND order_delivered_customer_at < '{CUTOFF}'""",
    )
    labeled = to_pandas(predictions.delivery_estimate_model(spark, data_dir)).dropna()
    mae = (labeled.predicted_days - labeled.actual_days).abs().mean()
    assert mae <= 0.9 * (labeled.actual_days - median).abs().mean()
    assert 0.85 <= (labeled.actual_days <= labeled.promised_days).mean() <= 0.96


def test_low_review_model_beats_base_rate(spark, large_sample_dir):
    labeled = to_pandas(predictions.low_review_model(spark, large_sample_dir)).dropna()
    is_low = labeled.is_low.astype(bool)
    assert area_under_roc(labeled.low_probability, is_low) >= 0.6
    assert ((labeled.low_probability - is_low) ** 2).mean() < is_low.var(ddof=0)


MASK_OUTCOMES_SQL = f"""
    FROM shop_orders WHERE (order_purchase_timestamp >= '{CUTOFF}') IS NOT TRUE
    UNION ALL BY NAME
    SELECT order_id, customer_id, order_purchase_timestamp, order_estimated_delivery_date
    FROM shop_orders WHERE order_purchase_timestamp >= '{CUTOFF}'"""
MASK_REVIEWS_SQL = f"""
    FROM order_reviews WHERE order_id NOT IN
        (SELECT order_id FROM shop_orders WHERE order_delivered_customer_date >= '{CUTOFF}')"""


@pytest.mark.parametrize(
    ("model", "scored_by", "table", "hidden"),
    [
        (
            "late_delivery_model",
            "order_purchase_timestamp",
            "shop_orders",
            MASK_OUTCOMES_SQL,
        ),
        (
            "delivery_estimate_model",
            "order_purchase_timestamp",
            "shop_orders",
            MASK_OUTCOMES_SQL,
        ),
        (
            "low_review_model",
            "order_delivered_customer_date",
            "order_reviews",
            MASK_REVIEWS_SQL,
        ),
    ],
    ids=["late", "estimate", "review"],
)
def test_every_new_order_is_scored_without_data_leakage(
    spark, awkward_dir, tmp_path, model, scored_by, table, hidden
):
    masked_dir = shutil.copytree(awkward_dir, tmp_path / "blind")
    with connect_duckdb(awkward_dir) as connection:
        connection.sql(hidden).to_parquet(str(masked_dir / f"{table}.parquet"))
    predict = getattr(predictions, model)
    unmasked, masked = (
        to_pandas(predict(spark, str(data_dir))).set_index("order_id").sort_index()
        for data_dir in (awkward_dir, masked_dir)
    )
    new_orders_sql = f"SELECT order_id FROM shop_orders WHERE {scored_by} >= '{CUTOFF}'"
    expected = fetch_sql_rows(awkward_dir, new_orders_sql)
    assert list(unmasked.index) == sorted(order_id for (order_id,) in expected)
    assert (
        np.isfinite(unmasked.iloc[:, :-1]).all(axis=None)
        and (unmasked.iloc[:, 0] >= 0).all()
    )
    np.testing.assert_allclose(unmasked.iloc[:, :-1], masked.iloc[:, :-1], atol=1e-6)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_review_score_effects_match_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = """-- uses: wide_orders
        SELECT avg_review_score, 1, approval_delay_days, seller_handling_days, transit_days, late
        FROM wide_orders WHERE COLUMNS('_at$|avg_review_score') IS NOT NULL"""
    orders = np.array(fetch_sql_rows(data_dir, query), dtype=float)
    fitted = to_pandas(predictions.review_score_drivers(spark, data_dir))
    expected = np.linalg.lstsq(orders[:, 1:], orders[:, 0])[0]
    np.testing.assert_allclose(fitted.coefficient, expected, atol=1e-9)
    assert set(fitted.order_count) == {len(orders)}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_seller_and_state_effects_match_ridge_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = """-- uses: shipments
        SELECT seller_id, customer_state, total_delivery_days FROM shipments"""
    shipments = pd.DataFrame(
        fetch_sql_rows(data_dir, query), columns=["seller", "state", "days"]
    )
    observed = shipments.dropna()
    design = pd.get_dummies(observed[["seller", "state"]], dtype=float)
    mean = observed.days.mean()
    ridge = 10 * np.eye(design.shape[1])
    expected = mean + np.linalg.solve(
        design.T @ design + ridge, design.T @ (observed.days - mean)
    )

    inputs = map(create_reader(spark, data_dir), ["order_items", STAGES, "customers"])
    fitted = to_pandas(effects.seller_state_effects(*inputs))
    assert len(fitted) == len(expected)
    fitted = fitted.set_index(fitted.factor + "_" + fitted.member).loc[design.columns]
    np.testing.assert_allclose(fitted.adjusted_days, expected, atol=1e-9)
    assert (fitted.observation_count == design.sum()).all()


def test_seller_and_state_effects_raise_on_non_convergence(spark, awkward_dir):
    inputs = map(
        create_reader(spark, awkward_dir), ["order_items", STAGES, "customers"]
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        effects.seller_state_effects(*inputs, max_passes=1)


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_segments_are_compact_and_assign_sellers_to_nearest_centroid(
    spark, request, folder
):
    sellers = to_pandas(
        predictions.seller_segments(spark, request.getfixturevalue(folder))
    )
    features = sellers.iloc[:, 1:5].assign(order_count=np.log(sellers.order_count))
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(sellers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == sellers.segment).mean() >= 0.95
    assert (
        squared_distances[sellers.index, sellers.segment].sum()
        <= 0.6 * scaled_features.size
    )


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_segment_count_matches_distinct_feature_vectors(spark, kinds):
    delivery_days = [5.0] * 300 + [5.001, 5.002, 90.0][: kinds - 1]
    performance_df = create_local_dataframe(
        spark,
        [(f"s{i}", 20, 0.1, 0.1, value) for i, value in enumerate(delivery_days)],
        "seller_id string, order_count long, late_shipping_pct double, late_delivery_pct double, "
        "avg_delivery_days double",
    )
    sellers = segments.seller_segments(performance_df).collect()
    assert {row.segment for row in sellers} == set(range(kinds))


def test_forecast_beats_per_state_historical_mean_baseline(spark, large_sample_dir):
    query = """-- uses: wide_orders
        SELECT customer_state,
               count(*) / date_diff('week', date_trunc('week', min(min(order_purchase_at)) OVER ()),
                                    DATE '2018-10-01')
        FROM wide_orders WHERE order_purchase_at < '2018-10-01' GROUP BY customer_state"""
    forecasts = to_pandas(predictions.order_volume_forecast(spark, large_sample_dir))
    baseline = forecasts.customer_state.map(
        dict(fetch_sql_rows(large_sample_dir, query))
    )
    squared_error = ((forecasts.forecast_orders - forecasts.actual_orders) ** 2).sum()
    assert squared_error <= 0.5 * ((baseline - forecasts.actual_orders) ** 2).sum()


def test_forecast_covers_every_state_with_order_history(spark, awkward_dir):
    query = """-- uses: wide_orders
        SELECT customer_state, week::DATE,
               count(*) FILTER (date_trunc('week', order_purchase_at) = week)
        FROM wide_orders, range(DATE '2018-10-01', DATE '2018-10-29', INTERVAL 7 DAY) weeks(week)
        WHERE customer_state IS NOT NULL
        GROUP BY ALL HAVING min(order_purchase_at) < '2018-10-01'"""
    forecast_df = predictions.order_volume_forecast(spark, awkward_dir)
    assert_same_rows(
        forecast_df.drop("forecast_orders"), fetch_sql_rows(awkward_dir, query)
    )
    assert all(0 <= row.forecast_orders < float("inf") for row in forecast_df.collect())


def test_forecast_extrapolates_trend_without_data_leakage(spark):
    forecast_start = date(2018, 10, 1)
    first_week_end = datetime(2018, 10, 7, 23, 59)
    orders = [
        order(f"o{week}-{i}", bought=first_week_end + timedelta(weeks=week))
        for week, count in {-3: 2, -2: 4, -1: 6, 0: 50}.items()
        for i in range(count)
    ]
    stages_df = build_delivery_stages(make_df(spark, "shop_orders", *orders))
    customers_df = make_df(spark, "customers", make_customer("c1"))
    forecast_df = forecast.forecast_weekly_orders(
        stages_df, customers_df, forecast_start
    )
    forecasts = to_pandas(forecast_df).sort_values("week_start")
    np.testing.assert_allclose(forecasts.forecast_orders, [8, 10, 12, 14])
    assert list(forecasts.actual_orders) == [50, 0, 0, 0]


def test_recovers_synthetic_complaint_themes_and_late_delivery_lift(spark):
    # Synthetic review comments: three complaint themes and praise, all sharing filler words.
    theme_terms = {
        "delay": "slow waiting weeks overdue tracking",
        "damage": "broken cracked dented leaking torn",
        "mistake": "wrong colour size different swapped",
        "praise": "great lovely quick perfect thanks",
    }
    rng = np.random.default_rng(0)
    orders = []
    reviews = [review("r", "unknown order", 1, review_comment_title="The parcel")]
    for theme, words in theme_terms.items():
        score = 5 if theme == "praise" else 1
        for i in range(60):
            key = f"{theme}{i}"
            delivered_at = "2018-02-01" if theme == "delay" else "2018-01-01"
            text = f"The parcel: {', '.join(rng.choice(words.upper().split(), 4, replace=False))}!"
            orders.append(order(key, arrived=delivered_at, due="2018-01-10"))
            reviews.append(review(key, key, score, review_comment_message=text))

    stages_df = build_delivery_stages(make_df(spark, "shop_orders", *orders))
    rows = themes.complaint_themes(
        make_df(spark, "order_reviews", *reviews), stages_df
    ).collect()
    themes_by_terms = {frozenset((row.top_terms or "").split()): row for row in rows}

    assert (
        len(themes_by_terms) == 4 and themes_by_terms[frozenset()].complaint_count == 1
    )
    for theme, lift in {"delay": 3.0, "damage": 0.0, "mistake": 0.0}.items():
        row = themes_by_terms[frozenset(theme_terms[theme].split())]
        assert (row.complaint_count, row.late_lift) == (60, lift)


def test_all_complaints_with_informative_terms_get_theme_with_large_vocabulary(spark):
    # 12,000 synthetic words, each appearing in three complaints.
    word_expr = "translate(string(id % 12000), '0123456789', 'abcdefghij')"
    reviews_df = spark.range(36_000).selectExpr(
        "string(id) AS review_id",
        "string(id) AS order_id",
        "1 AS review_score",
        "string(NULL) AS review_comment_title",
        f"{word_expr} AS review_comment_message",
    )
    rows = themes.complaint_themes(
        reviews_df, build_delivery_stages(make_df(spark, "shop_orders"))
    ).collect()
    assert all(row.theme is not None and row.top_terms for row in rows)
    assert sum(row.complaint_count for row in rows) == 36_000
