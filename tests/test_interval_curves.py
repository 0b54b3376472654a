"""Tests for permit lifetime bounds and interval-censored curves against reference results."""

import math
from datetime import UTC, date, datetime

import numpy as np
import pytest

from shopspan.operators.interval_curves import (
    fit_interval_censored_curves,
    fit_turnbull_curve,
)
from shopspan.plans.survival.sightings import (
    interval_survival_curves,
    permit_life_bounds,
)
from shopspan.sources.tables import create_small_df
from tests.brute_force import kaplan_meier
from tests.support import assert_same_rows, append_rows, report

LIFETIMES_SCHEMA = "kind string, y_lower double, y_upper double"


def test_lifetime_bounds_for_each_evidence_type(spark, tmp_path):
    # Versions of each permit as (status, closure date, update day in January 2020).
    histories = {
        "open": [("폐업", "20200103", 3), ("영업", "20200103", 9)],
        "dated": [("영업", None, 15), ("폐업", "2020-01-11", 20)],
        "between": [
            ("폐업", None, 3),
            ("영업", None, 5),
            ("폐업", None, 9),
            ("폐업", "", 20),
        ],
        "closed before it opened": [("폐업", "20190101", 7)],
        "closed in the future": [("영업", None, 4), ("폐업", "20990101", 4)],
        "never seen": [("폐업", None, None)],
        "": [("폐업", "20200111", 11)],
    }
    versions = [
        (permit_no, *version)
        for permit_no, history in histories.items()
        for version in history
    ]
    rows = [
        {
            "ledger_no": ledger_no,
            "mgtno": permit_no,
            "trdstatenm": status,
            "dcbymd": close_date,
        }
        | {
            "apvpermymd": "20200101",
            "updatedt": day and datetime(2020, 1, day, 23, tzinfo=UTC),
        }
        for ledger_no, (permit_no, status, close_date, day) in enumerate(versions)
    ]
    bounds_df = permit_life_bounds(
        spark, append_rows(tmp_path, "permits", rows), as_of=date(2020, 1, 31)
    )
    expected = [
        ("open", "trading", 30.0, math.inf),
        ("dated", "dated", 10.0, 10.0),
        ("between", "undated", 4.0, 8.0),
        ("closed before it opened", "undated", 0.0, 6.0),
        ("closed in the future", "undated", 3.0, 30.0),
        ("never seen", "undated", 0.0, 30.0),
    ]
    bounds_days_df = bounds_df.selectExpr(
        "mgtno", "evidence", "y_lower * 30.44", "y_upper * 30.44"
    )
    assert_same_rows(bounds_days_df, expected)


@pytest.mark.parametrize("seed", range(4))
def test_turnbull_curve_matches_brute_force_em_likelihood(seed):
    rng = np.random.default_rng(seed)
    steps = np.arange(13)
    (first, last), counts = np.sort(
        rng.integers(13, size=(2, 25)), axis=0
    ), rng.integers(1, 9, 25)
    in_interval = (first[:, None] <= steps) & (steps <= last[:, None])
    expected_pmf = np.full(13, 1 / 13)
    for _ in range(20_000):
        expected_pmf *= (
            counts / (in_interval @ expected_pmf) @ in_interval / counts.sum()
        )
    actual_pmf = -np.diff(fit_turnbull_curve(first, last, counts, 12), append=0)
    assert in_interval @ actual_pmf == pytest.approx(
        in_interval @ expected_pmf, abs=1e-4
    )
    assert (
        counts @ np.log(in_interval @ actual_pmf)
        > counts @ np.log(in_interval @ expected_pmf) - 1e-5
    )


def test_overlapping_intervals_match_analytic_solution(spark):
    # The likelihood p * (p + q) * q * q is maximized at p = 1/3.
    lifetimes = [
        ("a", 0, 2),
        ("a", 1, 5),
        ("a", 4, 6),
        ("a", 4, 99),
        (None, 0, math.inf),
        ("b", 1, 1),
    ]
    curves = {"a": [1, 1, 2 / 3, 2 / 3, 0], None: [1] * 5, "b": [1, 0, 0, 0, 0]}
    expected = [
        (kind, months, 4 if kind == "a" else 1, float(survival))
        for kind, curve in curves.items()
        for months, survival in zip([0, 1, 2, 4, 5], curve)
    ]
    actual_df = fit_interval_censored_curves(
        create_small_df(spark, lifetimes, LIFETIMES_SCHEMA), ["kind"], [5, 4, 2, 1, 0]
    )
    assert_same_rows(actual_df, expected)


def test_exact_and_right_censored_lifetimes_match_kaplan_meier(spark):
    durations, events = (
        np.random.default_rng(0).integers([1, 0], [40, 2], (500, 2)).T.tolist()
    )
    lifetimes = [
        ("a", age, age if event else math.inf) for age, event in zip(durations, events)
    ]
    actual_df = fit_interval_censored_curves(
        create_small_df(spark, lifetimes, LIFETIMES_SCHEMA), ["kind"], range(31)
    )
    assert_same_rows(
        actual_df,
        [("a", t, 500, kaplan_meier(durations, events, t)) for t in range(31)],
    )


def test_recovers_true_curve_from_yearly_observations_at_scale(spark):
    uniform, phase = (
        f"(abs(hash(id, {salt}) % 100000) + 0.5D) / 100000" for salt in (1, 2)
    )
    lifetimes_df = spark.range(1_000_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 7)) AS kind",
        f"30 * pow(-ln({uniform}), 1 / 1.5D) AS life",
        f"life - pmod(life - 12 * {phase}, 12) AS visit",
        "greatest(visit, 0) AS y_lower",
        "visit + 12 AS y_upper",
    )
    curves = fit_interval_censored_curves(
        lifetimes_df, ["kind"], range(0, 61, 6), step=0.5
    ).toPandas()
    assert len(curves) == 8 * 11 and curves["shop_count"].sum() == 11_000_000
    assert np.allclose(
        curves["survival"], np.exp(-((curves["months"] / 30) ** 1.5)), atol=0.02
    )


def test_ledger_curves_lie_within_kaplan_meier_bounds(
    spark, data_dir, result, tmp_path
):
    curves = interval_survival_curves(spark, data_dir, str(tmp_path)).toPandas()
    lifetimes = result("permit_life_bounds")
    assert curves.query("months == 0")["shop_count"].sum() == len(lifetimes)
    for row in curves.query("months == 36 and shop_count > 300").itertuples():
        group = lifetimes[lifetimes["business_type"] == row.business_type]
        is_closed = group["evidence"] != "trading"
        upper_durations = group["y_upper"].where(is_closed, group["y_lower"])
        low, high = (
            kaplan_meier(durations, is_closed, 36)
            for durations in (group["y_lower"], upper_durations)
        )
        assert low - 0.001 < row.survival < high + 0.001
    fits = report(tmp_path, "distributions")
    errors = {
        name: abs(curves[name] - curves["survival"]) @ curves["shop_count"]
        for name in fits
    }
    assert min(errors, key=errors.get) == max(
        fits, key=lambda name: fits[name]["log_likelihood"]
    )
    assert max(errors.values()) < 0.05 * curves["shop_count"].sum()


@pytest.mark.parametrize("count", [0, 2])
def test_handles_ledger_without_closures(spark, tmp_path, count):
    permit = {"trdstatenm": "영업", "apvpermymd": "20200101"}
    data_dir = append_rows(
        tmp_path, "permits", [permit | {"mgtno": str(n)} for n in range(count)]
    )
    curves = interval_survival_curves(spark, data_dir, months=[12]).collect()
    assert curves == [(None, 12, 2, 1.0, None, None, None)][:count]
