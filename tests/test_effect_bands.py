"""Test confidence bands and pooling on simulated shops against a dense Hessian over all types."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shopspan.models.bounded_likelihood import log_likelihood_derivatives
from shopspan.models.effect_bands import compute_effect_bands, fit_pooling_grid
from shopspan.models.effects import block_diagonal
from shopspan.models.lifetime import LifetimeModel
from shopspan.plans.survival.bounded_fits import survival_effect_bands
from tests.support import assert_same_rows, append_rows, report

TYPE_SHARES = {"cafe": 0.49, "bar": 0.49, "rare": 0.02}
POOLING_STRENGTHS = (0.5, 100.0)


def _true_median(business_types, competitors, hump):
    return 40 * np.exp(
        hump * (business_types == "cafe") * np.exp(-((np.log1p(competitors) - 3) ** 2))
    )


def _shops(spark, hump, count=6_000):
    rng = np.random.default_rng(0)
    business_types = rng.choice(list(TYPE_SHARES), count, p=list(TYPE_SHARES.values()))
    competitors, distance = np.expm1(rng.uniform(0, 6, (2, count)))
    lifetime = _true_median(business_types, competitors, hump) * np.exp(
        rng.logistic(size=count) / 2
    )
    features = {"cnt_competitor_500m": competitors, "dist_nearest_subway": distance}
    bounds = {
        "y_lower": lifetime.clip(max=90),
        "y_upper": np.where(lifetime < 90, lifetime, math.inf),
    }
    return spark.createDataFrame(
        pa.table({"business_type": business_types} | features | bounds)
    )


@pytest.fixture(scope="module")
def humped(spark):
    shops_df = _shops(spark, hump=1.0)
    return shops_df, fit_pooling_grid(shops_df, "loglogistic", POOLING_STRENGTHS)


def _dense_design_matrix(model, rows):
    """Return the collected rows and a design matrix of shared terms followed by per-type terms."""
    rows = rows.withColumn("terms", model.terms()).toPandas()
    shared_terms = np.stack(rows["terms"])
    business_types = rows["business_type"].to_numpy()[:, None]
    return rows, np.hstack(
        [
            shared_terms,
            *(shared_terms * (business_types == name) for name in TYPE_SHARES),
        ]
    )


def _dense_negative_hessian(model, shops_df, pooling):
    """Return the negative Hessian over all parameters and the per-type penalty matrix."""
    rows, terms = _dense_design_matrix(model, shops_df)
    type_coefficients = dict(model.types.table.collect())
    params = np.hstack(
        [
            model.shape,
            model.coefficients,
            *(type_coefficients[name] for name in TYPE_SHARES),
        ]
    )
    type_penalty = block_diagonal(
        2 * np.eye(1), *(pooling * effect.own_penalty() for effect in model.effects)
    )
    shared_penalties = (effect.shared_penalty() for effect in model.effects)
    derivatives = log_likelihood_derivatives(
        "loglogistic", params, np.hstack([rows[["y_lower", "y_upper"]], terms])
    )
    return (
        derivatives[1:, 1:]
        + block_diagonal(
            np.diag([1, 0]), *shared_penalties, *[type_penalty] * len(TYPE_SHARES)
        ),
        type_penalty,
    )


def test_bands_and_log_evidence_match_dense_hessian(humped):
    shops_df, fits = humped
    for pooling, fit in fits.items():
        model = fit.model
        neg_hessian, type_penalty = _dense_negative_hessian(model, shops_df, pooling)
        log_det_ratio = (
            len(TYPE_SHARES) * np.linalg.slogdet(type_penalty)[1]
            - np.linalg.slogdet(neg_hessian)[1]
        )
        assert fit.log_evidence == pytest.approx(
            model.log_likelihood + log_det_ratio / 2, abs=0.01
        )

        grid, terms = _dense_design_matrix(
            model, model.along_effects(model.types.table.drop("own"))
        )
        gradients = (
            np.column_stack([np.log(grid["survival_months"]), terms]) / model.shape
        )
        grid["error"] = np.sqrt(
            (gradients * np.linalg.solve(neg_hessian, gradients.T).T).sum(axis=1)
        )
        rows = pd.merge(
            compute_effect_bands(fit).drop("survival_months").toPandas(), grid
        )
        width = np.log(rows["high_months"] / rows["low_months"])
        assert len(rows) == len(grid) and np.allclose(
            width, 2 * 1.959964 * rows["error"], 1e-3
        )


def test_bands_cover_true_curves_and_are_wider_for_rare_type(humped):
    rows = (
        compute_effect_bands(humped[1][0.5])
        .where("feature = 'cnt_competitor_500m'")
        .toPandas()
    )
    true_medians = _true_median(rows["business_type"], rows["value"], hump=1.0)
    assert true_medians.between(rows["low_months"], rows["high_months"]).mean() > 0.85
    width = (
        (rows["high_months"] / rows["low_months"]).groupby(rows["business_type"]).mean()
    )
    assert max(width["cafe"], width["bar"]) < 1.4 < width["rare"]


def test_prefers_strong_pooling_unless_types_differ(spark, humped):
    assert list(humped[1]) == [0.5, 100.0]
    assert list(
        fit_pooling_grid(_shops(spark, hump=0.0), "loglogistic", POOLING_STRENGTHS)
    ) == [100.0, 0.5]


def test_job_bands_contain_saved_model_curves(spark, tiny_dir, tmp_path):
    bands_df = survival_effect_bands(spark, tiny_dir, str(tmp_path))
    curves_df = LifetimeModel.load(spark, f"{tmp_path}/model").effect_curves()
    within_bands_df = bands_df.where(
        "low_months < survival_months AND survival_months < high_months"
    )
    assert_same_rows(within_bands_df.select(curves_df.columns), curves_df)
    evidence = list(report(tmp_path, "pooling").values())
    assert evidence[0] == max(evidence) and not curves_df.isEmpty()


def test_returns_no_bands_without_closures(spark, tmp_path):
    append_rows(
        tmp_path,
        "stores",
        [{"id": 1, "lon": 127.0, "lat": 37.5, "open_date": date(2010, 1, 1)}],
    )
    assert not survival_effect_bands(spark, append_rows(tmp_path, "poi", [])).collect()
