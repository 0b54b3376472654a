"""Tests for interval-censored lifetime models on simulated known effects and the shop table."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopspan.functions.normal import log_sf, log_sf_array
from shopspan.models import grouped_newton
from shopspan.models.bounded_likelihood import DISTRIBUTIONS, log_likelihood_derivatives
from shopspan.models.lifetime import LifetimeModel, fit_lifetime_model
from shopspan.models.survival import LOCATION_FEATURES, fit_survival_model
from shopspan.plans.survival.bounded_fits import (
    interval_survival_fit,
    nonlinear_survival_run,
)
from shopspan.sources.exports import read_csv
from shopspan.sources.tables import create_small_df
from tests.brute_force import c_index, kaplan_meier
from tests.support import assert_same_rows, append_rows, report

FEATURES_SCHEMA = (
    "business_type string, cnt_competitor_500m bigint, dist_nearest_subway double"
)
INTERVAL_SCHEMA = f"{FEATURES_SCHEMA}, y_lower double, y_upper double"
TRUE_SCALES = {"cafe": 30.0, "bar": 60.0, None: 45.0}
TRUE_SHAPE = 1.4
SURVIVAL_FUNCTIONS = {
    "weibull": lambda u: np.exp(-u),
    "loglogistic": lambda u: 1 / (1 + u),
    "lognormal": lambda u: np.vectorize(math.erfc)(np.log(u) / math.sqrt(2)) / 2,
}
DENSITY_FUNCTIONS = {
    "weibull": lambda u: u * np.exp(-u),
    "loglogistic": lambda u: u / (1 + u) ** 2,
    "lognormal": lambda u: np.exp(-(np.log(u) ** 2) / 2) / math.sqrt(math.tau),
}


def _simulate_shops(count, effect_fn):
    """Simulate shops with their true ``scale`` and a Weibull-distributed lifetime in ``life``."""
    rng = np.random.default_rng(0)
    shops = pd.DataFrame(
        {
            "business_type": rng.choice(list(TRUE_SCALES), count),
            "cnt_competitor_500m": np.expm1(rng.uniform(0, 6, count)).astype(int),
            "dist_nearest_subway": np.expm1(rng.uniform(3, 8, count)),
        }
    )
    shops["scale"] = [TRUE_SCALES[kind] for kind in shops["business_type"]] * np.exp(
        effect_fn(shops)
    )
    return shops.assign(life=shops["scale"] * rng.weibull(TRUE_SHAPE, count))


def _linear_effect(shops):
    log_competitors, log_distance = (
        np.log1p(shops[name]) for name in LOCATION_FEATURES
    )
    return -0.2 * log_competitors + 0.1 * log_distance


def _apply_censoring(shops, months):
    event = (shops["life"] < months).astype(int)
    upper = shops["life"].where(event == 1, math.inf)
    duration = shops["life"].clip(upper=months)
    return shops.assign(y_lower=duration, y_upper=upper, duration=duration, event=event)


def _to_spark_df(spark, shops):
    return spark.createDataFrame(pa.Table.from_pandas(shops)).repartition(3)


def _log_likelihood(distribution, lower, upper, scale, shape):
    survival_fn = SURVIVAL_FUNCTIONS[distribution]
    u_lower = (lower / scale) ** shape
    u_upper = (upper / scale) ** shape
    with np.errstate(all="ignore"):
        density = shape / lower * DENSITY_FUNCTIONS[distribution](u_lower)
        return np.log(
            np.where(
                lower == upper, density, survival_fn(u_lower) - survival_fn(u_upper)
            )
        ).sum()


@pytest.mark.parametrize("distribution", DISTRIBUTIONS)
def test_log_likelihood_derivatives_match_finite_differences(distribution):
    bounds = [(2, 2), (0, 3), (1, 4), (5, math.inf), (0, math.inf), (0.3, 0.31)]
    samples = np.column_stack([bounds, np.ones(6), np.linspace(-1, 1, 6)])
    params = np.array([1.3, -1.0, 0.4])
    derivatives = log_likelihood_derivatives(distribution, params, samples)
    scale = np.exp(-samples[:, 2:] @ params[1:] / params[0])
    assert derivatives[0, 0] == pytest.approx(
        _log_likelihood(distribution, *samples.T[:2], scale, params[0])
    )
    for i, step in enumerate(np.eye(3) * 1e-6, 1):
        forward, backward = (
            log_likelihood_derivatives(distribution, params + delta, samples)[0]
            for delta in (step, -step)
        )
        assert (forward - backward) / 2e-6 * [1, -1, -1, -1] == pytest.approx(
            derivatives[i], rel=1e-5
        )


def test_recovers_true_parameters_from_interval_censored_data(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(grouped_newton, "_TYPES_PER_BATCH", 2)
    shops = _simulate_shops(30_000, _linear_effect)
    shops["y_lower"] = (shops["life"] // 24 * 24).clip(upper=72)
    shops["y_upper"] = (shops["y_lower"] + 24).where(shops["life"] < 72, math.inf)
    model = fit_lifetime_model(_to_spark_df(spark, shops))
    assert model.shape == pytest.approx(TRUE_SHAPE, rel=0.02)
    assert np.divide(model.coefficients[1:], -model.shape) == pytest.approx(
        [-0.2, 0.1], abs=0.01
    )
    predictions = model.predict(_to_spark_df(spark, shops[:200])).toPandas()
    assert np.allclose(
        predictions["survival_months"],
        predictions["scale"] * math.log(2) ** (1 / TRUE_SHAPE),
        0.04,
    )


def test_normal_log_sf_does_not_underflow_in_extreme_tail(spark):
    z = np.append(np.linspace(-30, 30, 241), [1e3, math.inf, -math.inf])
    tails = [math.erfc(abs(value) / math.sqrt(2)) / 2 for value in z[:-3]]
    asymptotic = -5e5 - math.log(1e3 * math.sqrt(math.tau)) - 1e-6
    exact = np.where(z[:-3] >= 0, np.log(tails), np.log1p(-np.array(tails)))
    expected = pytest.approx([*exact, asymptotic, -math.inf, 0], rel=1e-11, abs=0)
    assert log_sf_array(z) == expected
    z_df = create_small_df(spark, [(value,) for value in z.tolist()], "z double")
    assert [tail for (tail,) in z_df.select(log_sf(F.col("z"))).collect()] == expected


def test_recovers_lognormal_parameters_from_interval_censored_data(spark):
    shops = _simulate_shops(20_000, _linear_effect)
    lifetimes = shops["scale"] * np.random.default_rng(1).lognormal(
        0, 1 / TRUE_SHAPE, len(shops)
    )
    shops["y_lower"] = (lifetimes // 12 * 12).clip(upper=96)
    shops["y_upper"] = (shops["y_lower"] + 12).where(lifetimes < 96, math.inf)
    model = fit_lifetime_model(_to_spark_df(spark, shops), distribution="lognormal")
    assert model.shape == pytest.approx(TRUE_SHAPE, rel=0.02)
    predictions = model.predict(_to_spark_df(spark, shops[:200])).toPandas()
    assert np.allclose(predictions["survival_months"], predictions["scale"], 0.04)
    expected = SURVIVAL_FUNCTIONS["lognormal"](
        (36 / predictions["survival_months"]) ** model.shape
    )
    assert np.allclose(predictions["survival_probability_3y"], expected, 1e-10)


def test_interval_model_matches_duration_event_model_on_right_censored_data(spark):
    shops_df = _to_spark_df(
        spark, _apply_censoring(_simulate_shops(9_000, _linear_effect), 50)
    )
    interval_model = fit_lifetime_model(shops_df)
    event_model = fit_survival_model(shops_df)
    assert interval_model.shape == pytest.approx(event_model.shape, rel=1e-3)
    predictions = event_model.predict(shops_df).withColumnRenamed(
        "survival_months", "expected"
    )
    survival_prob = interval_model.chance_of_outlasting(36)
    predictions = (
        interval_model.with_factors(predictions)
        .withColumn("chance", survival_prob)
        .toPandas()
    )
    assert np.allclose(
        predictions["survival_months"], predictions["expected"], rtol=1e-3
    )
    assert np.allclose(
        predictions["chance"], predictions["survival_probability_3y"], atol=1e-3
    )


def test_standard_errors_match_numerical_hessian(spark):
    shops = _apply_censoring(_simulate_shops(1_500, _linear_effect), 50)
    shops.loc[shops.eval("event == 1 and index % 3 == 0"), "y_lower"] /= 2
    model = fit_lifetime_model(_to_spark_df(spark, shops))
    predictions = model.predict(_to_spark_df(spark, shops)).toPandas()
    log_scale = (
        np.log(predictions["survival_months"]) - math.log(math.log(2)) / model.shape
    )
    type_dummies = pd.get_dummies(predictions["business_type"], dummy_na=True)
    design_matrix = (
        np.log1p(predictions[list(LOCATION_FEATURES)])
        .join(type_dummies)
        .to_numpy(float)
    )

    def perturbed_log_likelihood(delta):
        scale = np.exp(log_scale + design_matrix @ delta[1:])
        shape = model.shape + delta[0]
        return _log_likelihood(
            "weibull", predictions["y_lower"], predictions["y_upper"], scale, shape
        )

    def negative_hessian_entry(a, b):
        return (
            perturbed_log_likelihood(a - b)
            + perturbed_log_likelihood(b - a)
            - perturbed_log_likelihood(a + b)
            - perturbed_log_likelihood(-a - b)
        ) / 4e-8

    steps = np.eye(6) * 1e-4
    expected = np.sqrt(
        np.diag(
            np.linalg.inv(
                [[negative_hessian_entry(a, b) for a in steps] for b in steps]
            )
        )
    )[:3]
    actual = pd.DataFrame(model.estimates)[["shape", *LOCATION_FEATURES]].T
    assert actual["std_error"].to_numpy() == pytest.approx(expected, rel=1e-3)
    assert (abs(actual["estimate"] - [TRUE_SHAPE, -0.2, 0.1]) < 3 * expected).all()


def test_recovers_nonlinear_effect_specific_to_one_business_type(spark, tmp_path):
    def nonlinear_effect(shops):
        log_competitors = np.log1p(shops["cnt_competitor_500m"])
        return (shops["business_type"] == "cafe") * np.exp(
            -((log_competitors - 3) ** 2)
        )

    shops = _apply_censoring(_simulate_shops(30_000, nonlinear_effect), 90)
    model = fit_lifetime_model(_to_spark_df(spark, shops), curved=True)
    curves = model.effect_curves().where("feature = 'cnt_competitor_500m'").toPandas()
    curves["cnt_competitor_500m"] = curves["value"]
    expected_scales = [TRUE_SCALES[kind] for kind in curves["business_type"]] * np.exp(
        nonlinear_effect(curves)
    )
    assert np.allclose(
        curves["survival_months"],
        expected_scales * math.log(2) ** (1 / TRUE_SHAPE),
        rtol=0.1,
    )

    model.save(str(tmp_path))
    edge_cases = [
        ("cafe", 20, None),
        ("unseen", None, 1e9),
        (None, 10**9, 0.0),
        (None, 402, 0.0),
    ]
    edge_cases = create_small_df(spark, edge_cases, FEATURES_SCHEMA)
    months = [row.survival_months for row in model.predict(edge_cases).collect()]
    assert all(15 < value < 90 for value in months) and months[2] == months[3]
    assert_same_rows(
        LifetimeModel.load(spark, str(tmp_path)).predict(edge_cases),
        model.predict(edge_cases),
    )


def test_fit_handles_widely_varying_scales_and_uninformative_features(spark):
    lifetimes = [
        ("short", 0.03),
        ("short", 0.07),
        *(("long", 100.0 + n) for n in range(300)),
    ]
    rows = [(kind, 5, None, lifetime, lifetime) for kind, lifetime in lifetimes]
    shops_df = create_small_df(spark, rows, INTERVAL_SCHEMA)
    model = fit_lifetime_model(shops_df)
    assert [model.estimates[name]["std_error"] for name in LOCATION_FEATURES] == [
        None,
        None,
    ]
    months = dict(
        model.predict(shops_df).select("business_type", "survival_months").collect()
    )
    assert 0.03 < months["short"] < 0.07 and 220 < months["long"] < 280


@pytest.mark.parametrize("bounds", [(2, 1), (-1, 1), (0, 0), (None, 1), (1, math.nan)])
def test_fit_rejects_invalid_bounds(spark, bounds):
    shops_df = create_small_df(spark, [("a", 1, 1.0, *bounds)], INTERVAL_SCHEMA)
    with pytest.raises(ValueError, match="impossible bounds"):
        fit_lifetime_model(shops_df)


def test_interval_fit_maximizes_likelihood(result):
    shops = result("survival_model_training").drop(columns="survival_months")
    predictions = (
        result("interval_survival_fit").merge(shops).fillna({"business_type": "(none)"})
    )
    assert (
        0.95 * len(shops) < len(predictions) < len(shops)
        and (predictions["y_lower"] == 0).any()
    )
    assert (
        predictions.query("y_lower == y_upper")
        .groupby("business_type")["y_lower"]
        .nunique()
        .min()
        > 1
    )
    ((shape, fitted_log_likelihood),) = (
        predictions[["shape", "log_likelihood"]].drop_duplicates().to_numpy()
    )
    log_scale = np.log(predictions["survival_months"]) - math.log(math.log(2)) / shape
    design_matrix = pd.get_dummies(predictions["business_type"]).join(
        np.log1p(predictions[list(LOCATION_FEATURES)])
    )
    design_matrix = design_matrix.to_numpy(float)
    assert np.allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_scale)[0], log_scale
    )

    def perturbed_log_likelihood(log_scale_delta=0.0, shape_delta=0.0):
        bounds = predictions["y_lower"], predictions["y_upper"]
        return _log_likelihood(
            "weibull", *bounds, np.exp(log_scale + log_scale_delta), shape + shape_delta
        )

    assert perturbed_log_likelihood() == pytest.approx(fitted_log_likelihood, abs=1e-6)
    for step in (1e-5, -1e-5):
        assert (
            max(
                perturbed_log_likelihood(shape_delta=step),
                *(
                    perturbed_log_likelihood(step * column)
                    for column in design_matrix.T
                ),
            )
            < perturbed_log_likelihood()
        )


def test_nonlinear_model_is_calibrated_and_no_worse_than_baseline(
    spark, data_dir, result, tmp_path
):
    predictions = nonlinear_survival_run(spark, data_dir, str(tmp_path)).toPandas()
    assert sorted(predictions["id"]) == sorted(result("survival_model_training")["id"])
    test = predictions[predictions["is_test"]]
    train = predictions[~predictions["is_test"]]
    expected = c_index(test["duration"], test["event"], test["survival_months"])
    assert (
        set(predictions["c_index"])
        == {expected}
        == {report(tmp_path, "backtest")["c_index"]}
    )
    assert (
        expected
        > result("survival_backtest").set_index("cutoff_year")["c_index"][2015] - 0.01
    )
    for group_key in (
        "business_type",
        *(np.log2(1 + train[name]) // 1 for name in LOCATION_FEATURES),
    ):
        for _, group in train.groupby(group_key):
            observed = kaplan_meier(group["duration"], group["event"], 36)
            calibration_error = group["survival_probability_3y"].mean() - observed
            assert len(group) < 300 or abs(calibration_error) < 0.05

    schema = (
        "business_type string, feature string, value double, survival_months double"
    )
    effects = read_csv(spark, f"{tmp_path}/effects", schema).toPandas()
    assert set(effects["business_type"]) == set(train["business_type"])
    assert set(effects["feature"]) == set(LOCATION_FEATURES)
    assert effects["survival_months"].min() > 0


@pytest.mark.parametrize("run", [interval_survival_fit, nonlinear_survival_run])
def test_returns_no_rows_without_closures(spark, tmp_path, run):
    append_rows(
        tmp_path,
        "stores",
        [{"id": 1, "lon": 127.0, "lat": 37.5, "open_date": date(2010, 1, 1)}],
    )
    assert run(spark, append_rows(tmp_path, "poi", [])).isEmpty()
