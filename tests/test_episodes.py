"""Test left truncation and time-varying covariates on simulated shops and the stores table."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shopspan.models.bounded_likelihood import (
    truncated_log_likelihood_derivatives,
    log_likelihood_derivatives,
)
from shopspan.models.lifetime import LifetimeModel, fit_lifetime_model
from shopspan.plans.survival.episodes import (
    time_varying_survival_fit,
    build_yearly_episodes,
)
from shopspan.sources.tables import create_small_df
from tests.support import assert_same_rows, append_rows, report

SHAPE, SCALE = 1.4, 40.0


def _to_spark_df(spark, lifetimes):
    return spark.createDataFrame(
        pa.Table.from_pandas(lifetimes.assign(business_type="cafe"))
    )


def _truncate_and_censor(entry, lifetime, censor_age):
    """Left-truncate lifetimes at ``entry`` and right-censor them at ``censor_age``."""
    bounds = {
        "y_lower": np.minimum(lifetime, censor_age),
        "y_upper": np.where(lifetime < censor_age, lifetime, math.inf),
    }
    return pd.DataFrame({"entry": entry, **bounds})[lifetime > entry]


def test_episode_splitting_preserves_likelihood():
    params = np.array([1.3, -2.0, 0.4])
    terms = [1, 0.7]
    episodes = np.array(
        [[0, 2, math.inf, *terms], [2, 5, math.inf, *terms], [5, 6, 8, *terms]]
    )
    expected = log_likelihood_derivatives("weibull", params, np.array([[6, 8, *terms]]))
    assert truncated_log_likelihood_derivatives(
        "weibull", params, episodes
    ) == pytest.approx(expected)


def test_delayed_entry_does_not_inflate_estimated_lifetime(spark):
    rng = np.random.default_rng(0)
    entry = rng.uniform(0, 60, 40_000)
    lifetime = SCALE * rng.weibull(SHAPE, 40_000)
    lifetimes_df = _to_spark_df(
        spark, _truncate_and_censor(entry, lifetime, entry + 24)
    )
    median = SCALE * math.log(2) ** (1 / SHAPE)
    adjusted, naive = (
        fit_lifetime_model(lifetimes_df, (), entry=name) for name in ("entry", None)
    )
    assert adjusted.shape == pytest.approx(SHAPE, rel=0.03)
    assert adjusted.predict(lifetimes_df).first().survival_months == pytest.approx(
        median, rel=0.03
    )
    assert naive.predict(lifetimes_df).first().survival_months > 1.3 * median


def test_recovers_true_effect_of_time_varying_competitor_count(spark):
    rng = np.random.default_rng(0)
    episodes = []
    num_at_risk = 12_000
    for entry in range(0, 96, 12):
        competitors = rng.integers(0, 40, num_at_risk)
        scale = SCALE * (1 + competitors) ** -0.25
        lifetime = scale * (
            (entry / scale) ** SHAPE + rng.exponential(size=num_at_risk)
        ) ** (1 / SHAPE)
        episodes.append(
            _truncate_and_censor(entry, lifetime, entry + 12).assign(rivals=competitors)
        )
        num_at_risk = (lifetime >= entry + 12).sum()
    model = fit_lifetime_model(
        _to_spark_df(spark, pd.concat(episodes)), ["rivals"], entry="entry"
    )
    for name, true_value in (("shape", SHAPE), ("rivals", -0.25)):
        actual = model.estimates[name]
        assert abs(actual["estimate"] - true_value) < 3 * actual["std_error"] < 0.05


@pytest.mark.parametrize(
    ("entry", "distribution"),
    [(3, "weibull"), (-1, "weibull"), (None, "weibull"), (1, "lognormal")],
)
def test_rejects_invalid_or_unsupported_entry_times(spark, entry, distribution):
    schema = "business_type string, entry int, y_lower int, y_upper int"
    lifetimes_df = create_small_df(spark, [("cafe", entry, 2, 4)], schema)
    with pytest.raises(ValueError):
        fit_lifetime_model(lifetimes_df, (), distribution, entry="entry")


def test_yearly_episodes_match_hand_computed_rows(spark):
    shops = [
        (1, date(2019, 12, 30), date(2021, 1, 1), True),
        (2, date(2020, 12, 31), date(2021, 6, 1), True),
        (3, date(2021, 1, 5), None, None),
        (4, date(2020, 1, 1), None, True),
        (5, date(2020, 1, 1), date(2020, 1, 1), True),
        (6, date(2010, 1, 1), date(2020, 1, 1), True),
        (7, None, None, False),
    ]
    shops = create_small_df(
        spark, shops, "id int, open_date date, close_date date, is_closed boolean"
    )
    actual_df = build_yearly_episodes(
        shops, as_of=date(2021, 1, 11), from_year=2020
    ).drop("first_day")
    expected_in_days = [
        (1, 2020, 2, 368, 1),
        (2, 2020, 0, 1, 0),
        (2, 2021, 1, 11, 0),
        (3, 2021, 0, 6, 0),
    ]
    assert_same_rows(
        actual_df,
        [
            (i, year, start / 30.44, end / 30.44, event)
            for i, year, start, end, event in expected_in_days
        ],
    )


def test_fitted_hazards_match_observed_closures(spark, data_dir, tmp_path):
    fitted_df = time_varying_survival_fit(spark, data_dir, str(tmp_path))
    rows = LifetimeModel.load(spark, f"{tmp_path}/model").predict(fitted_df).toPandas()
    features = np.log1p(rows[["trading_500m", "dist_nearest_subway"]].fillna(0))
    terms = (
        pd.get_dummies(rows["business_type"], dummy_na=True)
        .join(features)
        .to_numpy(float)
    )
    assert abs((rows["event"] - rows["hazard"]).to_numpy() @ terms).max() < 1e-3

    estimates = report(tmp_path, "estimates")["each_year"]
    closed = rows[rows["event"] == 1]
    shape = estimates["shape"]["estimate"]
    age = closed["duration"]
    rate = math.log(2) * shape / age * (age / closed["survival_months"]) ** shape
    assert np.log(rate).sum() - rows["hazard"].sum() == pytest.approx(
        estimates["log_likelihood"]
    )
    assert (
        rows["closure_probability_1y"].between(0, 1).all()
        and len(rows) > 3 * len(closed) > 0
    )


def test_returns_no_rows_without_closures(spark, tmp_path):
    append_rows(
        tmp_path,
        "stores",
        [{"id": 1, "lon": 127.0, "lat": 37.5, "open_date": date(2010, 1, 1)}],
    )
    assert not time_varying_survival_fit(
        spark, append_rows(tmp_path, "poi", [])
    ).collect()
