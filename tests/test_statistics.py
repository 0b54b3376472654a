"""Check concordance, AUC, life tables, Weibull fits and sketches against their definitions."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shopspan.models.weibull import fit_weibull
from shopspan.operators.concordance import approximate_concordance, concordance, roc_auc
from shopspan.operators.life_table import life_table, median_lifetime, survival_at
from shopspan.plans.geography.districts import estimate_distinct_stores
from shopspan.plans.survival.baselines import predict_location_baseline
from shopspan.plans.survival.labels import read_labelled
from shopspan.sources.tables import create_small_df
from tests import brute_force
from tests.support import assert_same_rows, run_sql, collect_stage_metrics

LIFETIMES_SCHEMA = "duration_days int, event int"


@pytest.fixture(scope="module")
def lives() -> pd.DataFrame:
    rng, size = np.random.default_rng(0), 3000
    days = np.where(rng.random(size) < 0.33, 64, rng.integers(1, 9000, size))
    scores = np.where(rng.random(size) < 0.2, 500.0, days + rng.random(size) * 6000)
    lifetimes = pd.DataFrame(
        {
            "group": rng.choice(["large", "small", None], size, p=[0.9, 0.01, 0.09]),
            "duration_days": days,
            "event": rng.integers(0, 2, size),
            "score": scores,
        }
    )
    edge_cases = [
        ("lone", 5, 1, 1.0),
        ("censored", 5, 0, 1.0),
        ("censored", 3_000_000, 0, 2.0),
    ]
    edge_cases += [("close scores", day, 1, 1000 + day / 1000) for day in range(1, 30)]
    return pd.concat(
        [lifetimes, pd.DataFrame(edge_cases, columns=lifetimes.columns)],
        ignore_index=True,
    )


def _iter_groups(pdf: pd.DataFrame, key: str):
    for name, group in pdf.groupby(key, dropna=False):
        yield None if pd.isna(name) else name, group


def test_pair_counts_are_exact(spark, lives):
    expected = []
    for name, group in _iter_groups(lives, "group"):
        metric_inputs = group["duration_days"], group["event"], group["score"]
        counts = len(group), int(group["event"].sum())
        expected.append(
            (
                name,
                *counts,
                *brute_force.count_concordance_pairs(*metric_inputs),
                brute_force.c_index(*metric_inputs),
            )
        )
    df = spark.createDataFrame(pa.Table.from_pandas(lives))
    assert_same_rows(concordance(df, "score", by=["group"]), expected)


def test_concordance_bounds_expanded_rows_per_task(spark):
    num_rows, num_bits = 120_000, 41
    duration_expr = "if(id = 0, 0, shiftleft(1L, 39)) AS duration_days"
    df = spark.range(num_rows).selectExpr("id AS score", duration_expr, "1 AS event")
    actual = []
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(concordance(df, "score").collect())
    )
    assert actual == [(num_rows, num_rows, num_rows - 1, num_rows - 1, 0, 1.0)]
    shuffle_read_stages = [
        stage for stage in stages if stage.shuffleReadRecords() == num_rows
    ]
    split_stage = max(shuffle_read_stages, key=lambda stage: stage.stageId())
    assert num_rows * num_bits / split_stage.numTasks() <= 500_000


def test_c_index_is_null_for_empty_input(spark):
    empty_df = create_small_df(spark, [], f"{LIFETIMES_SCHEMA}, score double")
    assert_same_rows(concordance(empty_df, "score"), [(0, 0, 0, 0, 0, None)])


def test_approximate_concordance_is_accurate_when_binned_scores_tie(spark, lives):
    df = spark.createDataFrame(pa.Table.from_pandas(lives))
    estimates = {
        row.group: row.c_index
        for row in approximate_concordance(df, "score", ["group"]).collect()
    }
    exact = {
        name: brute_force.c_index(
            group["duration_days"], group["event"], group["score"]
        )
        for name, group in _iter_groups(lives, "group")
    }
    assert estimates == pytest.approx(exact, abs=0.01)


def test_concordance_per_business_type(spark, data_dir, result):
    stores = (
        predict_location_baseline(read_labelled(spark, data_dir), 2015)
        .toArrow()
        .to_pandas()
    )
    estimates = dict(_iter_groups(result("approx_concordance"), "business_type"))
    for name, group in _iter_groups(stores, "business_type"):
        exact = brute_force.c_index(
            group["duration_days"], group["event"], group["predicted_days"]
        )
        (row,) = estimates.pop(name).itertuples()
        assert (row.test_rows, row.test_events) == (len(group), group["event"].sum())
        assert row.c_index == pytest.approx(
            math.nan if exact is None else exact, abs=0.01, nan_ok=True
        )
    assert not estimates


def test_auc_counts_ties_as_half_and_requires_both_classes(spark, lives):
    df = spark.createDataFrame(pa.Table.from_pandas(lives))
    aucs = dict(roc_auc(df, "score", "event", by=["group"]).collect())
    large_group = lives[lives["group"] == "large"]
    assert aucs["large"] == pytest.approx(
        brute_force.auc(large_group["event"], large_group["score"])
    )
    assert aucs["lone"] is None and aucs["censored"] is None


def test_life_table_matches_hand_computed_values(spark):
    life_table_df = life_table(
        create_small_df(
            spark, [(10, 1), (10, 0), (40, 1), (40, 0), (90, 1)], LIFETIMES_SCHEMA
        )
    )
    survival_df = life_table_df.select("duration_days", "at_risk", "survival")
    assert_same_rows(
        survival_df, [(10, 5, 4 / 5), (40, 3, 4 / 5 * 2 / 3), (90, 1, 0.0)]
    )
    summary_df = life_table_df.agg(
        survival_at(0.1), survival_at(1), survival_at(99), median_lifetime()
    )
    assert tuple(summary_df.first()) == (1.0, 0.8, 0.0, 90 / 30.44)


def test_weibull_fits_maximise_likelihood(result, data_dir):
    stores = run_sql(data_dir, "FROM @labelled_stores").to_pandas()
    fits = dict(_iter_groups(result("weibull_baseline"), "business_type"))
    for name, group in _iter_groups(stores, "business_type"):
        months, event = group["duration"], group["event"]
        if months[event == 1].nunique() < 2:
            continue

        def log_likelihood(shape, scale):
            log_hazard = np.log(shape / scale) + (shape - 1) * np.log(months / scale)
            return (event * log_hazard - (months / scale) ** shape).sum()

        (fit,) = fits.pop(name).itertuples()
        assert (fit.store_count, fit.closures) == (len(group), event.sum())
        assert fit.log_likelihood == pytest.approx(
            log_likelihood(fit.shape, fit.scale_months)
        )
        assert (fit.median_months / fit.scale_months) ** fit.shape == pytest.approx(
            math.log(2)
        )
        for shape_factor, scale_factor in [
            (1, 1.00001),
            (1, 0.99999),
            (1.00001, 1),
            (0.99999, 1),
        ]:
            assert (
                log_likelihood(
                    fit.shape * shape_factor, fit.scale_months * scale_factor
                )
                < fit.log_likelihood
            )
    assert not fits


def test_weibull_handles_nearly_equal_lifetimes(spark):
    rows = [
        ("a", 7000, 1),
        ("a", 7001, 1),
        ("a", 3, 0),
        ("one duration", 9, 1),
        ("one duration", 9, 1),
    ]
    (fit,) = fit_weibull(
        create_small_df(spark, rows, f"kind string, {LIFETIMES_SCHEMA}"), ["kind"]
    ).collect()
    assert fit.shape > 10_000 and fit.median_months == pytest.approx(
        7000.5 / 30.44, rel=1e-4
    )


def test_approximate_quantiles_are_within_rank_tolerance(result, data_dir):
    closed_stores = run_sql(
        data_dir, "FROM @labelled_stores WHERE event = 1"
    ).to_pandas()
    quantiles = dict(_iter_groups(result("approx_duration_quantiles"), "business_type"))
    for name, group in _iter_groups(closed_stores, "business_type"):
        durations = np.sort(group["duration"])
        rows = quantiles.pop(name).sort_values("pct")
        assert (
            rows["pct"].tolist()
            == [
                10,
                25,
                50,
                75,
                90,
            ]
            and rows["months"].is_monotonic_increasing
        )
        for row in rows.itertuples():
            ranks = np.flatnonzero(durations == row.months) + 1
            assert row.closures == len(durations)
            assert (
                np.abs(ranks - row.pct / 100 * row.closures).min()
                <= 0.01 * row.closures + 1
            )
    assert not quantiles


def test_distinct_store_estimates_are_within_tolerance(result, data_dir):
    exact_sql = """
        SELECT bas_id, count(*) AS n,
               count(DISTINCT (origin, store_id)) FILTER (store_id <> '') AS stores
        FROM @store_districts WHERE bas_id IS NOT NULL GROUP BY bas_id"""
    merged = (
        run_sql(data_dir, exact_sql)
        .to_pandas()
        .merge(result("approx_distinct_stores"), how="outer")
    )
    assert (merged["n"] == merged["store_rows"]).all()
    error = (merged["approx_stores"] - merged["stores"]).abs()
    assert (error <= np.maximum(2, merged["stores"] / 10)).all()


def test_distinct_estimate_is_invariant_to_duplicates_and_row_order(spark):
    stores_df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "'permit' AS origin",
        "CASE WHEN id < 3 THEN NULL WHEN id < 8 THEN '' ELSE string(id) END AS store_id",
        "string(floor(log2(id + 1) / 3)) AS bas_id",
    )

    def collect_estimates(df):
        return dict(
            estimate_distinct_stores(df).select("bas_id", "approx_stores").collect()
        )

    baseline = collect_estimates(stores_df)
    assert baseline["0"] == 0
    assert (
        collect_estimates(
            stores_df.union(stores_df.where("store_id LIKE '%7'")).repartition(5)
        )
        == baseline
    )
    assert (
        collect_estimates(
            stores_df.where("store_id LIKE '%7'").union(stores_df).coalesce(1)
        )
        == baseline
    )
