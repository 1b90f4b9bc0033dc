"""Validate queries that have no SQL definition against exact results and simple baselines."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickstar.analytics import queries as analytics
from clickstar.catalog import get_all_queries
from clickstar.definitions import load_sql
from clickstar.events.queries import classify_user_agents_full
from clickstar.functions.times import ntz_literal
from clickstar.models import queries as models
from clickstar.models.forecast import forecast_week
from clickstar.models.propensity import predict_cart_adds
from clickstar.models.recommendations import recommend
from clickstar.models.segments import MEASURES
from clickstar.plans.queries import compact_tables
from clickstar.schemas import DIM_PRODUCT, DIM_STORE, FACT, RAW, STAR_TABLES
from clickstar.sources import snapshot
from tests.awkward import HOLDOUT_TIMESTAMP, write_edge_case_snapshot
from tests.support import to_multiset, connect_duckdb, frame, write_snapshot
from tests.test_definitions import DEFINITION_PATHS

PRODUCT_VIEWS_SQL = """
    SELECT DISTINCT ip_address, product_id, event_ts < TIMESTAMP '2025-02-22' AS trains
    FROM fact_product_view JOIN dim_product USING (product_key)
    WHERE ip_address IS NOT NULL AND event_ts IS NOT NULL
"""


@pytest.fixture(scope="module")
def shop(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["shop", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if name not in DEFINITION_PATHS]
)
def test_empty_snapshot_returns_no_rows(spark, tmp_path, name):
    assert get_all_queries()[name](spark, write_snapshot(tmp_path)).collect() == []


def test_compaction_preserves_rows_and_writes_one_file_per_day(spark, awkward):
    actual = compact_tables(spark, awkward).toArrow()
    expected = Counter()
    for spec in (*STAR_TABLES, RAW):
        columns = f"'{spec.name}', {spec.stamp or 'NULL'}::DATE, count(*), count(DISTINCT stored)"
        sql = f"SELECT {columns} FROM {spec.name} AS stored GROUP BY 1, 2"
        expected += to_multiset(connect_duckdb(awkward).sql(sql).to_arrow_table())
    assert (
        to_multiset(actual, "table_name", "stamp_day", "row_count", "distinct_rows")
        == expected
    )
    assert set(to_multiset(actual, "files_after")) == {(1,)} and max(
        to_multiset(actual, "files_before")
    ) > (1,)


def test_full_taxonomy_classifies_each_user_agent_once(spark, folder):
    actual = classify_user_agents_full(spark, folder).toArrow()
    expected = (
        connect_duckdb(folder)
        .sql(load_sql("events/classify_user_agents"))
        .to_arrow_table()
    )
    common_columns = ("user_agent", "os", "device_type", "events")
    assert to_multiset(actual, *common_columns) == to_multiset(
        expected, *common_columns
    )
    assert all(browser for (browser,) in to_multiset(actual, "browser"))


def test_approx_unique_visitors(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT store_key, event_ts::DATE AS view_day, count(*), count(DISTINCT ip_address)
        FROM fact_product_view
        WHERE ip_address IS NOT NULL AND store_key IS NOT NULL AND event_ts IS NOT NULL
        GROUP BY CUBE (store_key, view_day)
    """)
    rows = analytics.approx_unique_visitors(spark, folder).collect()
    estimates = {(row["store_key"], row["view_day"]): row for row in rows}
    grains = {(1, 1): "store_day", (1, 0): "store", (0, 1): "day", (0, 0): "all"}
    assert len(rows) == len(exact)
    for store, day, views, visitors in exact.fetchall():
        row = estimates[store, day]
        assert (row["grain"], row["views"]) == (
            grains[store is not None, day is not None],
            views,
        )
        assert abs(row["visitors"] - visitors) <= 0.03 * visitors


def test_approx_delay_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT ingested_at::DATE, list_sort(list(epoch_us(ingested_at) // 1000000 - time_stamp))
        FROM fact_product_view
        WHERE ingested_at IS NOT NULL AND time_stamp IS NOT NULL
        GROUP BY ALL
    """)
    delays_by_day = dict(exact.fetchall())
    for row in analytics.approx_delay_quantiles(spark, folder).collect():
        delays = delays_by_day.pop(row["ingest_day"])
        assert (row["views"], row["max_delay"]) == (len(delays), delays[-1])
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            ranks = [
                rank for rank, delay in enumerate(delays, start=1) if delay == row[name]
            ]
            rank_error = min(abs(rank - quantile * len(delays)) for rank in ranks)
            assert rank_error <= 0.002 * len(delays) + 1
    assert not delays_by_day


def test_approx_heavy_hitters(spark, folder):
    rows = analytics.approx_heavy_hitters(spark, folder).collect()
    fact = connect_duckdb(folder).sql("FROM fact_product_view").df()
    for column in ("ip_address", "current_url", "referrer_url"):
        counts = fact[column].value_counts()
        total = counts.sum()
        heavy_hitters = {
            row["hot_value"]: row for row in rows if row["column_name"] == column
        }
        assert set(counts[counts >= total / 1_000].index) <= set(heavy_hitters)
        for value, row in heavy_hitters.items():
            assert row["total_rows"] == total
            assert (
                abs(row["estimated_rows"] - counts[value])
                <= total / 2_000
                <= counts[value]
            )


def test_product_pagerank(spark, folder):
    transitions = connect_duckdb(folder).sql(load_sql("analytics/product_moves")).df()
    in_weights = transitions.groupby("target")["weight"].sum()
    edges = transitions.dropna()
    edge_probs = edges["weight"] / edges.groupby("source")["weight"].transform("sum")
    scores = pd.Series(1 / len(in_weights), in_weights.index)
    for _ in range(20):
        contribs = (
            (edges["source"].map(scores) * edge_probs).groupby(edges["target"]).sum()
        )
        teleport_mass = 0.15 + 0.85 * scores.drop(edges["source"].unique()).sum()
        scores = teleport_mass / len(scores) + 0.85 * contribs.reindex(
            scores.index, fill_value=0
        )

    actual = (
        analytics.product_pagerank(spark, folder).toPandas().set_index("product_id")
    )
    assert actual["moves_in"].to_dict() == in_weights.to_dict()
    assert actual["score"].to_dict() == pytest.approx(scores.to_dict(), rel=1e-10)


def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, folder
):
    seen = defaultdict(set)
    holdout = defaultdict(set)
    viewer_counts = defaultdict(int)
    for ip, product, is_train in (
        connect_duckdb(folder).sql(PRODUCT_VIEWS_SQL).fetchall()
    ):
        (seen if is_train else holdout)[ip].add(product)
        if is_train:
            viewer_counts[product] += 1
    popular = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )

    recommendations = (
        models.product_recommendations(spark, folder).toPandas().sort_values("place")
    )
    by_ip = dict(list(recommendations.groupby("ip_address")))
    assert set(by_ip) == {ip for ip in seen if len(seen[ip]) < len(popular)}
    num_evaluated = hits = baseline_hits = 0
    for ip, rows in by_ip.items():
        unseen = [product for product in popular if product not in seen[ip]]
        assert list(rows["place"]) == list(range(1, len(unseen[:10]) + 1))
        assert rows["product_id"].is_unique and set(rows["product_id"]) <= set(unseen)
        assert (
            rows["score"].is_monotonic_decreasing and np.isfinite(rows["score"]).all()
        )
        num_evaluated += bool(holdout[ip] - seen[ip])
        hits += bool(holdout[ip] & set(rows["product_id"]))
        baseline_hits += bool(holdout[ip] & set(unseen[:10]))
    assert num_evaluated < 500 or hits >= 1.1 * baseline_hits


def test_cart_propensity_is_calibrated_and_beats_device_rate_baseline(spark, folder):
    def compute_auc(scores, labels):
        positives = labels.sum()
        u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
        return u_statistic / (positives * (~labels).sum())

    sessions = connect_duckdb(folder).sql(load_sql("models/session_outcomes")).df()
    is_train = sessions["session_start"] < HOLDOUT_TIMESTAMP
    predictions = models.cart_propensity(spark, folder).toPandas()
    holdout = sessions[~is_train].merge(predictions, validate="one_to_one")
    assert len(holdout) == len(predictions) == (~is_train).sum()
    assert holdout["probability"].between(0, 1).all()
    if len(holdout) >= 1_000:
        train = sessions[is_train]
        labels = holdout["added_to_cart"]
        device_rates = train.groupby("device_key")["added_to_cart"].mean()
        baseline = (
            holdout["device_key"]
            .map(device_rates)
            .fillna(train["added_to_cart"].mean())
        )
        auc_gain = compute_auc(holdout["probability"], labels) - compute_auc(
            baseline, labels
        )
        assert auc_gain >= 0.02
        assert holdout["probability"].mean() == pytest.approx(labels.mean(), abs=0.05)


def test_segments_are_close_to_best_kmeans_clustering(spark, folder):
    actual = models.visitor_segments(spark, folder).toArrow()
    measures = (
        connect_duckdb(folder).sql(load_sql("models/visitor_measures")).to_arrow_table()
    )
    assert to_multiset(actual, *measures.column_names) == to_multiset(measures)
    points = np.log1p(actual.select(MEASURES).to_pandas().to_numpy())

    def run_kmeans_step(labels):
        """Return the k-means cost of `labels` and each point's nearest-centroid label."""
        cluster_ids = np.unique(labels)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in cluster_ids]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cost = distances[
            np.arange(len(points)), np.searchsorted(cluster_ids, labels)
        ].sum()
        return cost, cluster_ids[distances.argmin(axis=1)]

    rng = np.random.default_rng(0)
    best_cost = math.inf
    for _ in range(30):
        labels = (
            ((points[:, None] - rng.choice(points, 5)) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(30):
            cost, labels = run_kmeans_step(labels)
        best_cost = min(best_cost, cost)

    segments = actual["segment"].to_numpy()
    cost, nearest = run_kmeans_step(segments)
    assert set(segments) == set(range(5))
    assert (nearest == segments).mean() >= 0.9
    assert cost <= 1.25 * best_cost
    activity = [points[segments == segment].sum(axis=1).mean() for segment in range(5)]
    assert activity == sorted(activity)


def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(spark, folder):
    hours = connect_duckdb(folder).sql(load_sql("analytics/hourly_traffic")).df()
    train = hours["views"].where(hours["hour_start"] < models.HOLDOUT_START)
    hours["mean"] = train.groupby(
        [hours["store_id"], hours["hour_start"].dt.hour]
    ).transform("mean")
    predictions = models.traffic_forecast(spark, folder).toPandas()
    holdout = hours.merge(predictions, validate="one_to_one")
    assert len(holdout) == len(predictions) == train.isna().sum()
    assert np.isfinite(holdout["forecast"]).all() and (holdout["forecast"] >= 0).all()
    errors = {
        name: math.dist(holdout[name], holdout["views"])
        for name in ("forecast", "mean")
    }
    assert errors["forecast"] <= 1.1 * errors["mean"]


def test_forecast_trains_on_full_history(spark):
    stores = frame(spark, DIM_STORE.columns, [(1, "long ago"), (2, "never")])
    fact = frame(
        spark, FACT.columns, [{"store_key": 1, "event_ts": datetime(2020, 1, 1, 9)}]
    )
    by_store = (
        forecast_week(fact, stores, models.HOLDOUT_START).toPandas().groupby("store_id")
    )
    assert by_store["forecast"].sum().to_dict() == pytest.approx(
        {"long ago": 7, "never": 0}
    )


def test_models_have_no_holdout_leakage(spark, awkward):
    fact, products, stores = snapshot.tables(
        spark, awkward, FACT, DIM_PRODUCT, DIM_STORE
    )
    cutoff = models.HOLDOUT_START
    train = fact.where(F.col("event_ts") < ntz_literal(cutoff))
    assert to_multiset(recommend(fact, products, cutoff)) == to_multiset(
        recommend(train, products, cutoff)
    )
    full, truncated = (
        forecast_week(df, stores, cutoff).drop("views") for df in (fact, train)
    )
    assert to_multiset(full) == to_multiset(truncated)

    full = predict_cart_adds(fact, HOLDOUT_TIMESTAMP)
    session_starts = full.select(
        "ip_address", F.col("session_start").alias("time_stamp")
    )
    first_events = fact.join(session_starts, session_starts.columns, "left_semi")
    # The last week has no rows from training sessions, so keep only each session's first events.
    is_retained = F.col("time_stamp") < HOLDOUT_TIMESTAMP + 86_400
    truncated = predict_cart_adds(
        fact.where(is_retained).unionByName(first_events), HOLDOUT_TIMESTAMP
    )
    before, after = (
        {row[:2]: row[3] for row in df.collect()} for df in (full, truncated)
    )
    assert after == pytest.approx(before)
