"""Test the survival model on simulated shops with known lifetime distributions."""

import math
from itertools import permutations
from statistics import fmean

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shopspan.models.shapley import explain
from shopspan.models.survival import FEATURES, SurvivalModel, fit_survival_model
from shopspan.sources.tables import create_small_df
from tests.support import assert_same_rows

SITE_SCHEMA = (
    "business_type string, cnt_competitor_500m bigint, dist_nearest_subway double"
)
SHOP_SCHEMA = f"{SITE_SCHEMA}, duration double, event int"
TRUE_SHAPE = 1.4
TRUE_MEDIANS = {"cafe": 30.0, "grill": 90.0, None: 55.0}


def _true_median(kind, competitor_count, subway_distance_m):
    return (
        TRUE_MEDIANS[kind]
        * ((1 + competitor_count) / 20) ** -0.25
        * ((1 + subway_distance_m) / 400) ** 0.1
    )


@pytest.fixture(scope="module")
def shops() -> pd.DataFrame:
    rng, size = np.random.default_rng(1), 20_000
    feature_arrays = (
        rng.choice(list(TRUE_MEDIANS), size),
        rng.integers(0, 90, size),
        rng.random(size) * 2000,
    )
    medians = np.array([_true_median(*site) for site in zip(*feature_arrays)])
    lifetime = medians * (rng.exponential(size=size) / math.log(2)) ** (1 / TRUE_SHAPE)
    censoring_time = rng.uniform(1, 120, size)
    return pd.DataFrame(dict(zip(FEATURES, feature_arrays))).assign(
        duration=np.minimum(lifetime, censoring_time),
        event=(lifetime <= censoring_time).astype(int),
    )


@pytest.fixture(scope="module")
def model(spark, shops) -> SurvivalModel:
    return fit_survival_model(spark.createDataFrame(pa.Table.from_pandas(shops)))


def _predict_medians(spark, model, sites) -> dict:
    return {
        row[:3]: row.survival_months
        for row in model.predict(create_small_df(spark, sites, SITE_SCHEMA)).collect()
    }


def test_recovers_true_shape_and_medians_from_censored_data(spark, model):
    sites = [
        (kind, competitor_count, subway_distance_m)
        for kind in TRUE_MEDIANS
        for competitor_count, subway_distance_m in [(5, 200.0), (80, 1500.0)]
    ]
    assert model.shape == pytest.approx(TRUE_SHAPE, rel=0.03)
    assert _predict_medians(spark, model, sites) == pytest.approx(
        {site: _true_median(*site) for site in sites}, rel=0.07
    )


def test_unseen_type_falls_back_to_average_and_null_distance_is_imputed(spark, model):
    sites = [
        ("cafe", 20, 700.0),
        ("unseen", 20, 700.0),
        ("grill", 20, 700.0),
        ("cafe", 20, None),
    ]
    cafe, unseen, grill, without_distance = map(
        _predict_medians(spark, model, sites).get, sites
    )
    assert cafe < unseen < grill and without_distance == pytest.approx(cafe, rel=0.02)


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(str(tmp_path))
    sites = [(kind, 3, 10.0) for kind in (*TRUE_MEDIANS, "unseen")]
    assert _predict_medians(
        spark, SurvivalModel.load(spark, str(tmp_path)), sites
    ) == _predict_medians(spark, model, sites)


def test_contributions_are_shapley_values(spark, model):
    background = [
        ("cafe", 0, 50.0),
        ("cafe", 70, 900.0),
        ("grill", 12, 300.0),
        (None, 40, 1800.0),
    ]
    site = ("grill", 3, 1200.0)
    feature_orders = list(permutations(range(3)))
    coalition_rows = {
        frozenset(order[:coalition_size]): [
            tuple(site[i] if i in order[:coalition_size] else row[i] for i in range(3))
            for row in background
        ]
        for order in feature_orders
        for coalition_size in range(4)
    }
    medians = _predict_medians(
        spark, model, [row for rows in coalition_rows.values() for row in rows]
    )
    coalition_values = {
        coalition: fmean(medians[row] for row in rows)
        for coalition, rows in coalition_rows.items()
    }

    def compute_marginal_contribution(order, feature):
        coalition = frozenset(order[: order.index(feature)])
        return coalition_values[coalition | {feature}] - coalition_values[coalition]

    contributions_df = explain(
        model,
        create_small_df(spark, [site], SITE_SCHEMA),
        create_small_df(spark, background, SITE_SCHEMA),
    )
    assert_same_rows(
        contributions_df.select("feature", "contribution", "base_months"),
        [
            (
                name,
                fmean(
                    compute_marginal_contribution(order, i) for order in feature_orders
                ),
                coalition_values[frozenset()],
            )
            for i, name in enumerate(FEATURES)
        ],
    )


@pytest.mark.parametrize(
    "rows",
    [
        [("a", 0, None, 5.0, 1)],
        [("a", 3, 10.0, 12.0, 1)] * 300,
        [("closes", 9, 1.0, 0.04, 1)] * 50 + [("never closes", 0, 9e5, 240.0, 0)] * 500,
    ],
    ids=["one shop", "equal lifetimes", "perfectly separated"],
)
def test_degenerate_data_yields_finite_predictions(spark, rows):
    model = fit_survival_model(create_small_df(spark, rows, SHOP_SCHEMA))
    sites = [rows[0][:3], rows[-1][:3], ("unseen", 10**9, 0.0)]
    assert all(
        0 < median < math.inf
        for median in _predict_medians(spark, model, sites).values()
    )


def test_constant_feature_has_zero_contribution(spark):
    shops_df = create_small_df(
        spark, [("a", n, None, 1.0 + n % 7, 1) for n in range(40)], SHOP_SCHEMA
    )
    contributions_df = explain(fit_survival_model(shops_df), shops_df, shops_df)
    assert contributions_df.where(
        "feature = 'dist_nearest_subway' AND contribution != 0"
    ).isEmpty()


def test_predictions_are_null_without_closure_events(spark):
    model = fit_survival_model(
        create_small_df(spark, [("a", 1, 1.0, 5.0, 0)], SHOP_SCHEMA)
    )
    assert not model.is_fitted
    assert (
        model.predict(create_small_df(spark, [("a", 1, 1.0)], SITE_SCHEMA)).first()[3:]
        == (None,) * 4
    )
