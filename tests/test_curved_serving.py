"""Test survival model selection, and scoring and explaining requests with a nonlinear model."""

from datetime import date

import numpy as np
import pytest

from shopspan.jobs import get_all_jobs
from shopspan.models.lifetime import load_model
from shopspan.models.shapley import explain
from shopspan.models.survival import FEATURES
from shopspan.plans.survival.bounded_fits import (
    nonlinear_request_explanations,
    survival_model_selection,
)
from shopspan.sources.tables import create_small_df
from tests.support import append_rows

SITES_SCHEMA = (
    "business_type string, cnt_competitor_500m bigint, dist_nearest_subway double"
)


@pytest.fixture(scope="module")
def trained(spark, tiny_dir, tmp_path_factory):
    """Return the sample request explanations and the directory of the model that produced them."""
    output_dir = tmp_path_factory.mktemp("curved")
    explanations_df = nonlinear_request_explanations(spark, tiny_dir, str(output_dir))
    return explanations_df.toPandas(), f"{output_dir}/model"


def test_contributions_sum_to_each_prediction(trained):
    requests = trained[0].groupby("request_id")
    assert set(requests["feature"].agg(frozenset)) == {frozenset(FEATURES)}
    total = requests["contribution"].sum() + requests["base_months"].first()
    assert np.allclose(total, requests["survival_months"].first())


def test_contributions_match_brute_force_shapley_values(spark, trained, no_broadcast):
    model = load_model(spark, trained[1])
    business_types = trained[0]["business_type"].value_counts().index
    background = [(business_types[n % 2], 3 * n, 90.0 * n or None) for n in range(9)]
    business_type, competitors, distance = site = business_types[0], 40, 50.0
    same_type_shops = [shop for shop in background if shop[0] == business_type]

    def predict_mean(rows):
        return (
            model.predict(create_small_df(spark, rows, SITES_SCHEMA))
            .toPandas()["survival_months"]
            .mean()
        )

    overall_mean = predict_mean(background)
    type_mean = predict_mean(same_type_shops)
    prediction = predict_mean([site])
    with_competitors = predict_mean(
        [(business_type, competitors, other) for _, _, other in same_type_shops]
    )
    with_distance = predict_mean(
        [(business_type, other, distance) for _, other, _ in same_type_shops]
    )
    expected = [
        type_mean - overall_mean,
        (with_competitors - type_mean + prediction - with_distance) / 2,
        (with_distance - type_mean + prediction - with_competitors) / 2,
    ]
    input_dfs = (
        create_small_df(spark, rows, SITES_SCHEMA)
        for rows in ([site, ("new", 1, None)], background)
    )
    actual = (
        explain(model, *input_dfs).toPandas().set_index(["business_type", "feature"])
    )
    assert actual.loc[business_type]["contribution"][
        list(FEATURES)
    ].to_numpy() == pytest.approx(expected)
    unseen = actual.loc["new"]
    assert np.allclose(
        unseen["contribution"].sum() + overall_mean, unseen["survival_months"]
    )


@pytest.mark.parametrize(
    "name", ["request_scoring", "request_responses", "business_type_ranking"]
)
def test_serving_jobs_accept_nonlinear_model(spark, tiny_dir, trained, name):
    rows = get_all_jobs()[name](spark, tiny_dir, model_dir=trained[1]).toPandas()
    rows = rows[rows["is_requested"]] if "is_requested" in rows else rows
    expected = trained[0].groupby("request_id")["survival_months"].first()
    assert len(rows) > 0.9 * len(expected)
    assert np.allclose(rows["survival_months"], expected[rows["request_id"]])


def test_nonlinear_forecast_is_conditional_on_current_age(spark, trained):
    model = load_model(spark, trained[1])
    shops_df = model.with_factors(
        create_small_df(spark, [("a", 5, 9.0, 24.0)], f"{SITES_SCHEMA}, age double")
    )
    median, probability = shops_df.select(
        "survival_months", model.chance_of_closing(shops_df.age, 12)
    ).first()
    start_survival, end_survival = (
        1 / (1 + (months / median) ** model.shape) for months in (24, 36)
    )
    assert probability == pytest.approx(1 - end_survival / start_survival)


def test_model_selection_matches_backtests_and_saves_best_model(
    spark, data_dir, result, tmp_path
):
    rows = (
        survival_model_selection(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("model")
    )
    brier = result("backtest_brier_scores").groupby("months")["brier_score"].first()
    c_index = result("survival_backtest").set_index("cutoff_year")["c_index"][2015]
    assert list(rows.loc["straight_weibull"])[:3] == pytest.approx([c_index, *brier])
    (best,) = rows.index[rows["is_best"]]
    assert best == rows.eval("brier_1y + brier_3y").idxmin()
    assert best == f"curved_{load_model(spark, f'{tmp_path}/model').distribution}"


def test_metrics_and_explanations_are_null_without_closures(spark, tmp_path):
    point = {"lat": 37.5, "business_type": "cafe"}
    append_rows(
        tmp_path,
        "stores",
        [point | {"id": 1, "lon": 127.0, "open_date": date(2020, 1, 1)}],
    )
    append_rows(tmp_path, "predict_requests", [point | {"request_id": 1, "lng": 127.0}])
    data_dir = append_rows(tmp_path, "poi", [])
    assert survival_model_selection(spark, data_dir).first()[1:] == (
        None,
        None,
        None,
        True,
    )
    explanations_df = nonlinear_request_explanations(spark, data_dir)
    assert (
        explanations_df.select("contribution", "survival_months").collect()
        == [(None, None)] * 3
    )
