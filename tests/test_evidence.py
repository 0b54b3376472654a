"""Test censoring weights, log-rank tests, bootstraps and forecasts against reference results."""

import math
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopspan.models.survival import SurvivalModel
from shopspan.operators.bootstrap import (
    classification_unit_columns,
    confidence_intervals,
    draw_weights,
    bootstrap_metrics,
    survival_unit_columns,
)
from shopspan.operators.censoring import with_censoring_weights
from shopspan.operators.logrank import chi_square_sf, logrank_test
from shopspan.plans.survival import outlook
from shopspan.plans.survival.evidence import backtest_brier_scores, metric_intervals
from shopspan.sources.exports import read_parquet
from shopspan.sources.tables import SCHEMAS, create_small_df
from tests.brute_force import kaplan_meier
from tests.support import assert_same_rows, append_rows, run_sql


def _lives(count, max_days):
    rng = np.random.default_rng(count)
    days = rng.integers(1, max_days, count)
    columns = {"id": range(count), "duration_days": days, "duration": days / 30.44}
    event = rng.integers(2, size=count)
    score = (days + rng.normal(0, 20, count)) // 5
    return pd.DataFrame(columns).assign(event=event, score=score)


def _to_spark_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows))


@pytest.fixture(scope="module")
def shops(data_dir):
    sql = "WITH s AS (SELECT *, year(open_date) AS open_year FROM @labelled_stores) FROM @placed(s)"
    return run_sql(data_dir, sql).to_pandas()


def _reference_weights(lifetimes, horizons):
    duration = lifetimes["duration"].to_numpy()
    event = lifetimes["event"].to_numpy()
    times = np.unique(duration)
    censoring_hazard = np.array(
        [np.mean(((duration == t) & (event == 0))[duration >= t]) for t in times]
    )
    rows = []
    for (shop_id, shop_duration, closed), months in product(
        zip(lifetimes["id"], duration, event), horizons
    ):
        uncensored_prob = np.prod(
            1 - censoring_hazard[times < min(shop_duration, months)]
        )
        rows.append(
            (
                shop_id,
                months,
                int(shop_duration > months),
                float(max(shop_duration > months, closed) / uncensored_prob),
            )
        )
    return rows


def test_censoring_weights_with_ties_and_duration_equal_to_horizon(spark):
    lifetimes = _lives(300, 40).assign(
        duration_days=lambda rows: rows["duration_days"] + 740
    )
    lifetimes["duration"] = lifetimes["duration_days"] / 30.44
    assert (lifetimes["duration"] == 25).any()
    weighted_df = with_censoring_weights(_to_spark_df(spark, lifetimes), [1, 25, 99])
    expected = _reference_weights(lifetimes, [1, 25, 99])
    assert_same_rows(weighted_df.select("id", "months", "survived", "weight"), expected)


def test_brier_scores_match_reference_and_beat_baseline(result, shops):
    rows = result("backtest_brier_scores")
    train = shops.query("open_year < 2015")
    weights = pa.Table.from_pandas(rows[["id", "months", "survived", "weight"]])
    assert_same_rows(
        weights, _reference_weights(shops.query("open_year >= 2015"), [12, 36])
    )
    curve = result("backtest_curves").set_index("months")["predicted"]
    for months, group in rows.groupby("months"):
        km_survival = kaplan_meier(train["duration"], train["event"], months)
        for name, probability in {
            "brier_score": group["probability"],
            "baseline_score": km_survival,
        }.items():
            assert np.allclose(
                group[name],
                np.mean(group["weight"] * (group["survived"] - probability) ** 2),
            )
        assert group["probability"].mean() == pytest.approx(curve[months])
        assert (group["brier_score"] < group["baseline_score"]).all()


def _reference_logrank(lifetimes, group_col):
    """Compute the log-rank result rows for one stratum using the full covariance matrix."""
    membership = pd.get_dummies(lifetimes[group_col]).astype(float)
    names = membership.columns
    membership = membership.to_numpy()
    days = lifetimes["duration_days"].to_numpy()
    event = lifetimes["event"].to_numpy()
    expected, covariance = np.zeros(len(names)), np.zeros((len(names), len(names)))
    for day in np.unique(days[event == 1]):
        n = np.sum(days >= day)
        d = event[days == day].sum()
        p = membership[days >= day].mean(axis=0)
        expected += d * p
        covariance += d * (n - d) / max(n - 1, 1) * (np.diag(p) - np.outer(p, p))
    residual = event @ membership - expected
    dof = max(int(np.sum(covariance.diagonal() > 0)) - 1, 0)
    statistic = (
        float(residual @ np.linalg.pinv(covariance, 1e-12) @ residual) if dof else None
    )
    test_result = statistic, dof, chi_square_sf(statistic, dof) if dof else None
    counts = (
        membership.sum(axis=0).astype(int).tolist(),
        (event @ membership).astype(int).tolist(),
    )
    return [(*row, *test_result) for row in zip(names, *counts, expected.tolist())]


@pytest.mark.parametrize(
    ("statistic", "dof"), [(3.841459, 1), (5.991465, 2), (11.0705, 5), (1074.679, 1000)]
)
def test_chi_square_sf_at_five_percent_critical_values(statistic, dof):
    assert chi_square_sf(statistic, dof) == pytest.approx(0.05, rel=1e-4)


def test_logrank_matches_hand_computed_values_with_ties_and_degenerate_groups(spark):
    # At risk: day 2 has 3 of a and 2 of b (2 close); day 4 has 1 and 2 (2 close); day 6 has only b.
    lifetimes = {
        "ties": ["a21", "a21", "a41", "b41", "b61", "c10"],
        "no closure": ["a30", "b50"],
        "all at once": ["a31", "b31"],
        "one type": ["a31", "a51"],
    }
    rows = [
        (stratum, group, int(day), int(event))
        for stratum in lifetimes
        for group, day, event in lifetimes[stratum]
    ]
    labels_df = create_small_df(
        spark, rows, "place string, kind string, duration_days int, event int"
    )
    statistic = (3 - 28 / 15) ** 2 / (9 / 25 + 2 / 9)
    test_result = (statistic, 1, math.erfc(math.sqrt(statistic / 2)))
    null_result = (None, 0, None)
    expected = [
        ("ties", "a", 3, 3, 28 / 15, *test_result),
        ("ties", "b", 2, 2, 47 / 15, *test_result),
        ("ties", "c", 1, 0, 0.0, *test_result),
        *(("no closure", group, 1, 0, 0.0, *null_result) for group in "ab"),
        *(("all at once", group, 1, 1, 1.0, *null_result) for group in "ab"),
        ("one type", "a", 2, 2, 2.0, *null_result),
    ]
    assert_same_rows(logrank_test(labels_df, ["place"], "kind"), expected)
    assert logrank_test(labels_df.limit(0), ["place"], "kind").isEmpty()


def test_logrank_with_hundreds_of_skewed_groups(spark):
    lifetimes = _lives(5_000, 60).assign(
        place=0, kind=np.random.default_rng(0).zipf(1.3, 5_000) % 300
    )
    expected = [(0, *row) for row in _reference_logrank(lifetimes, "kind")]
    assert_same_rows(
        logrank_test(_to_spark_df(spark, lifetimes), ["place"], "kind"), expected
    )


def test_logrank_job_matches_matrix_reference(result, shops):
    cells = shops.dropna(subset="business_type").groupby(["cell_x", "cell_y"])
    expected = [
        (*map(int, cell), *row)
        for cell, cell_shops in cells
        for row in _reference_logrank(cell_shops, "business_type")
    ]
    assert_same_rows(pa.Table.from_pandas(result("business_logrank")), expected)


def _concordance_pair_matrices(score, rank):
    """Return the indicator matrix of comparable ordered pairs and their concordance scores."""
    comparable = (rank[:, None] % 2 == 0) & (rank[:, None] < rank)
    return comparable * 1.0, comparable * (np.sign(score - score[:, None]) + 1) / 2


def test_bootstrap_replicates_match_weighted_pair_counts(spark):
    lifetimes = _lives(900, 50).assign(
        rank=lambda rows: 2 * rows["duration_days"] + 1 - rows["event"]
    )
    cells = (
        lifetimes.groupby(["score", "rank"])
        .size()
        .rename("count")
        .reset_index()
        .reset_index()
    )
    blocks = cells.groupby(cells.groupby("score")["index"].transform("min") // 20)[
        "count"
    ]
    comparable, concordance = _concordance_pair_matrices(
        cells["score"].to_numpy(), cells["rank"].to_numpy()
    )
    replicates = []
    for batch in range(2):
        weights = np.vstack(
            [
                draw_weights(counts.to_numpy(), "c", batch, block_id)
                for block_id, counts in blocks
            ]
        )
        estimate, *batch_replicates = (
            (w @ concordance @ w) / (w @ comparable @ w) for w in weights.T
        )
        replicates += batch_replicates
    units_df = _to_spark_df(spark, lifetimes).select(
        survival_unit_columns("c", "score")
    )
    assert len(blocks) > 8
    for partitioned_df in (units_df.coalesce(1), units_df.repartition(7)):
        (actual,) = bootstrap_metrics(partitioned_df, 64, block_cells=20).collect()
        assert actual == ("c", 900, estimate, sorted(replicates))


def test_intervals_agree_with_jackknife_and_are_null_without_pairs(spark):
    lifetimes = _lives(1_000, 50).assign(
        late=lambda rows: (rows["duration_days"] > 35) * 1, same=1
    )
    lifetimes_df = _to_spark_df(spark, lifetimes)
    units_df = lifetimes_df.select(survival_unit_columns("c", "score"))
    for label in ("late", "same"):
        units_df = units_df.union(
            lifetimes_df.select(classification_unit_columns(label, "score", label))
        )
    actual = {row.metric: row for row in confidence_intervals(units_df).collect()}
    assert actual["same"][1:] == (1_000, None, None, None, None)
    ranks = {
        "c": 2 * lifetimes["duration_days"] + 1 - lifetimes["event"],
        "late": lifetimes["late"],
    }
    for metric, rank in ranks.items():
        comparable, concordance = (
            m + m.T
            for m in _concordance_pair_matrices(
                lifetimes["score"].to_numpy(), rank.to_numpy()
            )
        )
        leave_one_out = (concordance.sum() / 2 - concordance.sum(axis=1)) / (
            comparable.sum() / 2 - comparable.sum(axis=1)
        )
        std_error, row = (
            leave_one_out.std() * math.sqrt(len(lifetimes) - 1),
            actual[metric],
        )
        assert row.estimate == concordance.sum() / comparable.sum()
        assert row.std_error == pytest.approx(std_error, rel=0.2)
        assert (
            std_error
            < row.estimate - row.ci_low
            < 3 * std_error
            > row.ci_high - row.estimate
            > std_error
        )


def test_metric_intervals_contain_exact_metrics(result):
    rows = result("metric_intervals").set_index("metric")
    exact = result("concordance_index").iloc[0]
    expected = {"c_index": (exact["test_rows"], exact["c_index"])}
    for row in result("closure_baseline_metrics").itertuples():
        expected[f"auc_{row.score_name}"] = (row.closed_rows + row.open_rows, row.auc)
    assert dict(zip(rows.index, zip(rows["unit_count"], rows["estimate"]))) == expected
    assert rows.eval(
        "ci_low < estimate - std_error < estimate + std_error < ci_high"
    ).all()


def test_forecast_matches_saved_model_and_observed_curve(
    spark, data_dir, shops, result, tmp_path, monkeypatch
):
    forecast_df = outlook.trading_store_forecast(spark, data_dir, str(tmp_path))
    rows = forecast_df.toPandas()
    active_shops = shops[(shops["event"] == 0) & shops["close_date"].isna()]
    per_store = rows.drop_duplicates("id").merge(result("survival_model_training"))
    assert (
        sorted(per_store["id"]) == sorted(active_shops["id"])
        and rows["bas_id"].isna().any()
    )

    shape = SurvivalModel.load(spark, f"{tmp_path}/model").shape
    age = per_store["age_months"]
    sql = "WITH s AS (SELECT *, 0 AS stratum FROM @labelled_stores) FROM @life_table(s)"
    life_table = run_sql(data_dir, sql).sort_by("duration")
    curves = {
        1e-9: lambda t: 0.5 ** ((t / per_store["survival_months"]) ** shape),
        0.05: lambda t: np.interp(t, life_table["duration"], life_table["survival"]),
    }
    districts = rows.groupby("bas_id", dropna=False)
    for name, months in {"1y": 12, "3y": 36}.items():
        probability_col = f"closure_probability_{name}"
        for tolerance, survival in curves.items():
            expected = np.mean(1 - survival(age + months) / survival(age))
            assert per_store[probability_col].mean() == pytest.approx(
                expected, abs=tolerance
            )
        assert np.allclose(
            rows[f"expected_closures_{name}"],
            districts[probability_col].transform("sum"),
        )
    assert (rows["district_stores"] == districts["id"].transform("size")).all()
    assert (
        read_parquet(spark, f"{tmp_path}/district_forecast").count()
        == districts.ngroups
    )

    monkeypatch.delattr(outlook, "train_and_save")
    rerun_df = outlook.trading_store_forecast(
        spark, data_dir, model_dir=f"{tmp_path}/model"
    )
    assert_same_rows(rerun_df, forecast_df)


def test_closure_probability_is_defined_when_survival_underflows(spark):
    model = SurvivalModel(2.0, 1.0, {}, {}, None)
    shop_df = spark.range(1).withColumn("survival_months", F.lit(1.0))
    assert shop_df.select(model.chance_of_closing(F.lit(500.0), 12)).first() == (1.0,)


def test_jobs_return_empty_or_null_results_without_closures(spark, tmp_path):
    shop = {"id": 1, "lon": 127.0, "lat": 37.5, "open_date": date(2020, 1, 1)}
    for name in SCHEMAS:
        data_dir = append_rows(tmp_path, name, [shop] if name == "stores" else [])
    assert backtest_brier_scores(spark, data_dir).isEmpty()
    assert outlook.trading_store_forecast(spark, data_dir).isEmpty()
    intervals_df = metric_intervals(spark, data_dir).drop("metric")
    assert_same_rows(
        intervals_df, [(count, None, None, None, None) for count in (1, 0, 0, 0)]
    )
