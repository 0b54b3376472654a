"""Test the Cox model against a brute-force reference and on simulated shops with known effects."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shopspan.models.cox import Effect, fit_cox
from shopspan.plans.survival.hazard_ratios import (
    restrict_to_age_interval,
    hazard_ratios_by_age,
)
from shopspan.sources.tables import create_small_df
from tests.support import append_rows

FEATURES = ["rivals", "metres"]
SCHEMA = "id int, business_type string, duration_days int, event int, rivals double, metres double"


def _simulate_shops(count, early_slope, late_slope, step=1):
    """Simulate shops whose ``rivals`` slope changes at day 300; the ``metres`` slope is fixed."""
    rng = np.random.default_rng(0)
    log_features = rng.uniform(0, 3, (count, 2))
    type_ids = rng.integers(3, size=count)
    base_rate = (1 + type_ids) / 1_500 * np.exp(-0.2 * log_features[:, 1])
    early_rate, late_rate = (
        base_rate * np.exp(slope * log_features[:, 0])
        for slope in (early_slope, late_slope)
    )
    cum_hazard = rng.exponential(size=count)
    lifetime = np.where(
        cum_hazard < 300 * early_rate,
        cum_hazard / early_rate,
        300 + (cum_hazard - 300 * early_rate) / late_rate,
    )
    censor_time = rng.uniform(1, 2_000, count)
    return pd.DataFrame(np.expm1(log_features), columns=FEATURES).assign(
        id=np.arange(count),
        block=np.arange(count) // 5,
        business_type=np.array(["cafe", "bar", None])[type_ids],
        duration_days=np.ceil(np.minimum(lifetime, censor_time) / step).astype(int)
        * step,
        event=(lifetime <= censor_time).astype(int),
    )


def _to_spark_df(spark, shops):
    return spark.createDataFrame(pa.table(shops))


def _reference_scores_and_information(shops, slopes):
    """Return score residuals and the information matrix for terms and ln(age) interactions."""
    log_features = np.log1p(shops[FEATURES].to_numpy())
    days = shops["duration_days"].to_numpy()
    strata = shops["business_type"].fillna("").to_numpy()
    scores = np.zeros((len(shops), 4))
    information = np.zeros((4, 4))
    for event_idx in np.flatnonzero(shops["event"]):
        risk_weights = (
            np.exp(log_features @ slopes)
            * (days >= days[event_idx])
            * (strata == strata[event_idx])
        )
        risk_weights /= risk_weights.sum()
        terms = np.hstack([log_features, log_features * math.log(days[event_idx])])
        centred = terms - risk_weights @ terms
        scores[event_idx] += centred[event_idx]
        scores -= risk_weights[:, None] * centred
        information += (centred.T * risk_weights) @ centred
    return scores, information


def test_cox_statistics_match_brute_force_reference(spark, no_broadcast):
    shops = _simulate_shops(600, 0.6, 0.2, step=90)
    effects = pd.DataFrame(fit_cox(_to_spark_df(spark, shops), FEATURES, ["block"]))
    scores, information = _reference_scores_and_information(
        shops, effects["slope"].to_numpy()
    )
    covariance = np.linalg.inv(information[:2, :2])
    block_influence = (
        pd.DataFrame(scores[:, :2]).groupby(shops["block"]).sum().to_numpy()
        @ covariance
    )
    assert np.allclose(covariance @ scores[:, :2].sum(axis=0), 0, atol=1e-6)
    assert np.allclose(effects["std_error"], np.sqrt(np.diag(covariance)))
    assert np.allclose(effects["robust_error"], np.linalg.norm(block_influence, axis=0))
    for term, effect in enumerate(effects.itertuples(), 2):
        term_indices = [0, 1, term]
        inverse = np.linalg.inv(information[np.ix_(term_indices, term_indices)])
        drift = inverse[-1] @ scores[:, term_indices].sum(axis=0)
        p_value = math.erfc(abs(drift) / math.sqrt(2 * inverse[-1, -1]))
        assert (effect.drift, effect.drift_p_value) == pytest.approx((drift, p_value))


def test_distinguishes_time_varying_from_constant_effect(spark):
    shops_df = _to_spark_df(
        spark, _simulate_shops(20_000, 0.6, 0.0).eval("duration = duration_days")
    )
    competitors, distance = fit_cox(shops_df, FEATURES, ["id"])
    assert (
        competitors.drift < 0
        and competitors.drift_p_value < 1e-9
        and distance.drift_p_value > 0.001
    )
    for age_interval, true_slope in (((0, 300), 0.6), ((300, math.inf), 0.0)):
        effects = fit_cox(
            restrict_to_age_interval(shops_df, *age_interval), FEATURES, ["id"]
        )
        assert [effect.slope for effect in effects] == pytest.approx(
            [true_slope, -0.2], abs=0.05
        )


def test_duplicate_rows_shrink_only_the_naive_standard_error(spark):
    shops = _simulate_shops(300, 0.3, 0.3)
    original, duplicated = (
        fit_cox(
            _to_spark_df(spark, pd.concat([shops] * copies, ignore_index=True)),
            FEATURES,
            ["id"],
        )[0]
        for copies in (1, 4)
    )
    expected = original.slope, original.std_error / 2, original.robust_error
    assert (
        duplicated.slope,
        duplicated.std_error,
        duplicated.robust_error,
    ) == pytest.approx(expected, rel=1e-4)


def test_perfect_predictor_has_finite_slope_and_null_feature_has_no_estimate(spark):
    rows = [(n, "cafe", 10 - n, 1, float(n), None) for n in range(3)]
    competitors, distance = fit_cox(
        create_small_df(spark, rows, SCHEMA), FEATURES, ["id"]
    )
    assert 0 < competitors.slope < 2 * competitors.std_error and distance == Effect(
        "metres", 3
    )


def test_age_bands_partition_closures_and_bracket_overall_slope(result):
    for _, rows in result("hazard_ratios_by_age").groupby("feature"):
        is_overall = (rows["from_months"] == 0) & (rows["to_months"] == math.inf)
        (overall,), bands = rows[is_overall].itertuples(), rows[~is_overall]
        assert len(bands) == 3 and bands["closures"].sum() == overall.closures
        assert bands["slope"].min() < overall.slope < bands["slope"].max()
        assert np.allclose(np.log2(rows["hazard_ratio"]), rows["slope"])


def test_hazard_ratios_are_null_for_empty_input(spark, tmp_path):
    append_rows(tmp_path, "stores", [])
    actual_df = hazard_ratios_by_age(spark, append_rows(tmp_path, "poi", []), ages=[])
    assert actual_df.select("closures", "hazard_ratio").collect() == [(0, None)] * 2
