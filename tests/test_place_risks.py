"""Tests for location risk estimation, using simulated cities with known risks and the stores table."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shopspan.functions.grid import CELL_COLUMNS
from shopspan.models.lifetime import LifetimeModel
from shopspan.models.places import PlacedModel, fit_place_risks, sql_log_gamma
from shopspan.operators.lookup import Lookup
from shopspan.plans.survival.place_effects import (
    place_request_explanations,
    place_risk_map,
)
from shopspan.sources.tables import create_empty_df, create_small_df
from tests.support import assert_same_rows, append_rows, run_sql

SHAPE, SCALE, WATCHED = 1.5, 40.0, 60.0
SITES_SCHEMA = "business_type string, x double, y double"


@pytest.fixture(scope="module")
def base(spark):
    """Return the baseline lifetime model for simulated stores at an average-risk location."""
    type_lookup = Lookup(
        create_empty_df(spark, "business_type string, own array<double>")
    )
    return LifetimeModel(
        "weibull", [], SHAPE, [-SHAPE * math.log(SCALE)], None, type_lookup
    )


def _city(num_stores, grid_size, cell_risk_fn):
    """Simulate stores on a square grid centred on the origin, with a third of them in one cell."""
    rng = np.random.default_rng(0)
    cells = rng.integers(grid_size, size=(num_stores, 2))
    cells[::3] = 0
    risk = cell_risk_fn(rng)[cells[:, 0], cells[:, 1]]
    lifetimes = SCALE * (rng.exponential(size=num_stores) / risk) ** (1 / SHAPE)
    stores = pd.DataFrame(cells - grid_size // 2, columns=CELL_COLUMNS).assign(
        business_type="cafe", risk=risk
    )
    return stores.assign(
        x=stores["cell_x"] * 250.0 + 1,
        y=stores["cell_y"] * 250.0 + 1,
        y_lower=np.minimum(lifetimes, WATCHED),
        y_upper=np.where(lifetimes < WATCHED, lifetimes, math.inf),
    )


def _simulate_nested_risks(draw):
    return np.kron(draw.gamma(8, 1 / 8, (8, 8)), np.ones((4, 4))) * draw.gamma(
        4, 1 / 4, (32, 32)
    )


def _fit(spark, base_model, stores):
    risks, cells_df = fit_place_risks(
        base_model, spark.createDataFrame(pa.table(stores.drop(columns=CELL_COLUMNS)))
    )
    return (
        risks,
        risks.with_risk(cells_df).toPandas().set_index(CELL_COLUMNS).sort_index(),
    )


def test_log_gamma(spark):
    values = [0.5, 1.0, 2.5, 40.0, 4096.0, 1e12]
    actual = (
        spark.range(1)
        .selectExpr(*(sql_log_gamma(f"{value!r}D") for value in values))
        .first()
    )
    assert list(actual) == pytest.approx(
        list(map(math.lgamma, values)), rel=1e-12, abs=1e-9
    )


def test_risks_match_coarse_to_fine_shrinkage(spark, base, no_broadcast):
    stores = _city(4_000, 32, _simulate_nested_risks).assign(fitted=1.0)
    stores["closed"], stores["due"] = (
        stores["y_upper"] < math.inf,
        (stores["y_lower"] / SCALE) ** SHAPE,
    )
    strengths = {}
    for width in (16, 4, 1):
        counts = stores[["closed"]].assign(due=stores["due"] * stores["fitted"])
        squares = counts.groupby([stores[axis] // width for axis in CELL_COLUMNS])

        def log_likelihood_gain(k):
            return sum(
                np.log((k + np.arange(observed)) / (k + expected)).sum()
                - k * math.log1p(expected / k)
                + expected
                for observed, expected in squares.sum().itertuples(index=False)
            )

        if (
            log_likelihood_gain(
                best_strength := max(2.0 ** np.arange(-1, 13), key=log_likelihood_gain)
            )
            > 1
        ):
            strengths[width], totals = (
                best_strength,
                squares.transform("sum") + best_strength,
            )
            stores["fitted"] *= totals["closed"] / totals["due"]
    risks, cells = _fit(spark, base, stores)
    assert risks.strengths == strengths and {4, 1} <= strengths.keys()
    assert np.allclose(
        cells["place_risk"], stores.groupby(CELL_COLUMNS)["fitted"].first()
    )


def test_recovers_true_risks_with_half_of_closures_undated(spark, base):
    stores = _city(60_000, 32, _simulate_nested_risks)
    is_undated = (stores["y_upper"] < math.inf) & (stores.index % 2 == 0)
    stores.loc[is_undated, ["y_lower", "y_upper"]] = 0.0, WATCHED
    risks, cells = _fit(spark, base, stores)
    true_risks = stores.groupby(CELL_COLUMNS)["risk"].first()
    assert np.corrcoef(np.log(true_risks), np.log(cells["place_risk"]))[0, 1] > 0.9
    assert 2 <= risks.strengths[1] <= 8
    assert cells["place_risk"][-16, -16] == pytest.approx(
        true_risks[-16, -16], rel=0.03
    )


def test_risks_shrink_to_one_when_cells_differ_only_by_noise(spark, base):
    _, cells = _fit(spark, base, _city(20_000, 32, lambda draw: np.ones((32, 32))))
    assert np.allclose(cells["place_risk"], 1, atol=0.05)
    assert cells.eval("closures / expected_closures").std() > 0.25


def test_saved_model_falls_back_to_coarser_risks_for_empty_cell(spark, base, tmp_path):
    stores = _city(8_000, 32, _simulate_nested_risks).query(
        "cell_x != 0 or cell_y != 0"
    )
    risks, _ = _fit(spark, base, stores.reset_index(drop=True))
    PlacedModel(base, risks).save(str(tmp_path))
    model = PlacedModel.load(spark, str(tmp_path))
    sites = [("cafe", 9.0, 9.0), (None, 1e6, 1e6)]
    scored_df = model.with_factors(create_small_df(spark, sites, SITES_SCHEMA))
    parent_risk = math.prod(
        squares.table.where("square_x = 0 AND square_y = 0").first().square_risk
        for width, squares in risks.squares.items()
        if width > 1
    )
    expected = [
        (risk, math.exp(-risk * (12 / SCALE) ** SHAPE)) for risk in (parent_risk, 1.0)
    ]
    assert parent_risk != 1
    assert_same_rows(
        scored_df.select("place_risk", model.chance_of_outlasting(12)), expected
    )


def test_risk_map_counts_all_stores_and_contributions_sum_to_predictions(
    spark, tiny_dir, tmp_path
):
    risk_map_df = place_risk_map(spark, tiny_dir, str(tmp_path))
    expected_sql = """SELECT cell_x, cell_y, count(*), count(*) FILTER (is_closed) FROM @placed(stores)
        WHERE coalesce(close_date, DATE '2026-05-01') > open_date GROUP BY ALL"""
    assert_same_rows(
        risk_map_df.select(*CELL_COLUMNS, "store_count", "closures"),
        run_sql(tiny_dir, expected_sql),
    )
    explanations = place_request_explanations(
        spark, tiny_dir, f"{tmp_path}/model"
    ).toPandas()
    by_request = explanations.groupby("request_id")
    total = by_request["contribution"].sum() + by_request["base_months"].first()
    assert set(by_request.size()) == {4} and np.allclose(
        total, by_request["survival_months"].first()
    )


def test_backtest_returns_one_row_per_metric(result):
    assert sorted(result("place_risk_backtest")["metric"]) == [
        "brier_1y",
        "brier_3y",
        "c_index",
    ]


@pytest.mark.parametrize("count", [0, 1])
def test_risk_defaults_to_one_without_closures(spark, tmp_path, count):
    store = {"id": 1, "lon": 127.0, "lat": 37.5, "open_date": date(2020, 1, 1)}
    append_rows(tmp_path, "stores", [store] * count)
    risk_map_df = place_risk_map(spark, append_rows(tmp_path, "poi", []))
    assert risk_map_df.drop(*CELL_COLUMNS).collect() == [(1, 0, 0.0, 1.0)] * count
