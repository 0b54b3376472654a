"""Test paired errors, reliability curves and FDR control against reference implementations."""

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopspan.operators.calibration import NUM_FOLDS, reliability_curves
from shopspan.operators.discoveries import with_q_values
from shopspan.operators.jackknife import (
    concordance_shifts,
    mean_shifts,
    paired_differences,
    count_pairs_per_cell,
)
from shopspan.operators.logrank import one_vs_rest_contrasts
from shopspan.plans.survival.comparison import (
    backtest_reliability,
    survival_model_gains,
)
from shopspan.settings import SEED
from shopspan.sources.tables import create_small_df
from tests.support import append_rows, collect_stage_metrics

WEIGHTED_SCHEMA = "id long, months int, survived int, weight double, probability double"


def _to_spark_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))


def _reference_concordance(rows):
    days, event, score = (
        rows[name].to_numpy() for name in ("duration_days", "event", "score")
    )
    survives_longer = (days[:, None] < days) | (days[:, None] == days) & (event == 0)
    concordance = (score[:, None] < score) + (score[:, None] == score) / 2
    return concordance[(event[:, None] == 1) & survives_longer].mean()


def test_paired_standard_errors_match_leave_one_out_jackknife(spark, no_broadcast):
    rng, count = np.random.default_rng(0), 400
    days = rng.integers(1, 70, count)
    event = rng.integers(2, size=count)
    days[::3], event[::3] = 20, 1
    shops = pd.DataFrame({"id": range(count), "duration_days": days, "event": event})
    noisy = days + rng.normal(0, 30, count)
    scores = {"flat": 0.0, "coarse": noisy // 20, "fine": noisy, "sharp": noisy + days}
    models = {
        name: shops.assign(model=name, score=score) for name, score in scores.items()
    }
    scored_df = _to_spark_df(spark, pd.concat(models.values()))
    shifts_df = concordance_shifts(scored_df, "score").withColumn(
        "metric", F.lit("c_index")
    )
    shifts_df = shifts_df.union(
        mean_shifts(scored_df, "score").withColumn("metric", F.lit("mean"))
    )
    actual = {
        row[:3]: row for row in paired_differences(shifts_df, list(models)).collect()
    }
    assert len(actual) == 12
    for metric, metric_fn in {
        "c_index": _reference_concordance,
        "mean": lambda r: r["score"].mean(),
    }.items():
        leave_one_out = {
            n: [metric_fn(rows.drop(i)) for i in range(count)]
            for n, rows in models.items()
        }
        for baseline, model in combinations(models, 2):
            row, diffs = actual[metric, model, baseline], np.subtract(
                leave_one_out[model], leave_one_out[baseline]
            )
            assert row.difference == pytest.approx(
                metric_fn(models[model]) - metric_fn(models[baseline])
            )
            assert row.std_error == pytest.approx(
                np.sqrt((count - 1) * diffs.var()), rel=1e-8
            )
            assert row.ci_high - row.ci_low == pytest.approx(
                2 * 1.959964 * row.std_error
            )
            assert (row.p_value < 0.05) == (row.ci_low * row.ci_high > 0)


def test_counts_pairs_without_shuffling_each_shop_once_per_split(spark, no_broadcast):
    rng, count = np.random.default_rng(2), 4_000
    rank = rng.choice(rng.integers(2**20, size=8), count)
    score = rng.integers(5_000, size=count)
    shops = pd.DataFrame({"model": "only", "score": score.astype(float), "rank": rank})
    results = []
    stages = collect_stage_metrics(
        spark,
        lambda: results.append(
            count_pairs_per_cell(_to_spark_df(spark, shops)).toPandas()
        ),
    )
    comparable = (rank[:, None] % 2 == 0) & (rank[:, None] < rank)
    concordance = comparable * (
        (score[:, None] < score) + (score[:, None] == score) / 2
    )
    for name, pairs in {"usable": comparable, "credit": concordance}.items():
        assert np.array_equal(
            shops.merge(results[0], "left")[name], pairs.sum(0) + pairs.sum(1)
        )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 8 * count


def test_concordance_standard_error_is_null_with_single_closure(spark):
    rows = [
        (n, model, n + 1, int(n == 0), float(n)) for n in range(3) for model in "ab"
    ]
    schema = "id long, model string, duration_days int, event int, score double"
    shifts_df = concordance_shifts(create_small_df(spark, rows, schema), "score")
    actual_df = paired_differences(
        shifts_df.withColumn("metric", F.lit("c")), ["a", "b"]
    )
    assert actual_df.collect() == [("c", "b", "a", 3, 1.0, 0.0, None, None, None, None)]


def test_gains_match_backtest_and_location_features_improve_metrics(result):
    gains = result("survival_model_gains").set_index(["metric", "model", "versus"])
    linear_gains = gains.xs(("straight_weibull", "type_only"), level=[1, 2])
    brier = result("backtest_reliability").groupby("months")["brier_score"].first()
    assert len(gains) == 18 and (gains["std_error"] > 0).all()
    assert linear_gains["estimate"][["brier_1y", "brier_3y"]].tolist() == pytest.approx(
        brier[[12, 36]]
    )
    assert linear_gains["ci_low"]["c_index"] > 0 > linear_gains["ci_high"]["brier_3y"]


def _reference_isotonic_fit(rows, probabilities):
    """Evaluate the isotonic fit at ``probabilities`` as the max-min of weighted interval means."""
    sums = (
        rows.assign(total=rows.eval("weight * survived")).groupby("probability").sum()
    )
    totals, weights = (
        np.append(0, sums[name].cumsum()) for name in ("total", "weight")
    )
    fitted = [
        max(
            min((totals[i + 1 :] - totals[start]) / (weights[i + 1 :] - weights[start]))
            for start in range(i + 1)
        )
        for i in range(len(sums))
    ]
    return np.array(fitted)[
        (np.searchsorted(sums.index, probabilities, "right") - 1).clip(min=0)
    ]


def test_reliability_matches_reference_and_detects_overconfidence(spark):
    rng, count = np.random.default_rng(1), 3_000
    probability = rng.integers(17, size=count) / 16
    weight = rng.choice([0, 1, 1.7], count)
    survived = (rng.random(count) < 0.3 + 0.4 * probability).astype(int)
    columns = {
        "id": range(count),
        "survived": survived,
        "weight": weight,
        "probability": probability,
    }
    weighted_df = _to_spark_df(spark, pd.DataFrame(columns).assign(months=12))
    steps = reliability_curves(weighted_df).toArrow().to_pandas().sort_values("step")
    fold = F.pmod(F.xxhash64(F.lit(SEED), "id"), F.lit(NUM_FOLDS))
    rows = weighted_df.withColumn("fold", fold).toArrow().to_pandas().sort_values("id")

    def brier_score(subset, probabilities):
        return (
            subset["weight"] * (subset["survived"] - probabilities) ** 2
        ).sum() / count

    fitted = _reference_isotonic_fit(rows, probability)
    baseline = brier_score(rows, np.average(survived, weights=weight))
    step_indices = np.searchsorted(steps["chance_from"], probability, "right") - 1
    assert steps["observed"].to_numpy()[step_indices] == pytest.approx(fitted)
    assert steps["store_count"].tolist() == np.bincount(step_indices).tolist()
    folds = [
        (rows[rows["fold"] == n], rows[rows["fold"] != n]) for n in range(NUM_FOLDS)
    ]
    held_out = sum(
        brier_score(test, _reference_isotonic_fit(train, test["probability"]))
        for test, train in folds
    )
    raw = brier_score(rows, probability)
    calibrated = brier_score(rows, fitted)
    components = steps.loc[:, "brier_score":].iloc[0].tolist()
    assert components == pytest.approx(
        [raw, raw - calibrated, baseline - calibrated, baseline, held_out]
    )
    assert calibrated < held_out < raw - 0.02


def test_reliability_handles_single_shop_and_unreached_horizon(spark):
    rows = [(1, 12, 1, 1.0, 1.0), (1, 600, 0, 0.0, 0.0)]
    curves = reliability_curves(create_small_df(spark, rows, WEIGHTED_SCHEMA)).collect()
    assert curves == [(12, 1, 0.0, 1.0, 1, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, None)]


@pytest.mark.parametrize("job", [survival_model_gains, backtest_reliability])
def test_returns_no_rows_without_training_closures(spark, tmp_path, job):
    shop = {"business_type": "cafe", "lon": 127.0, "lat": 37.5}
    append_rows(
        tmp_path,
        "stores",
        [shop | {"id": n, "open_date": date(n, 1, 1)} for n in (2010, 2020)],
    )
    assert job(spark, append_rows(tmp_path, "poi", [])).collect() == []


def test_q_values_across_many_ranges_with_ties_and_nulls(spark, no_broadcast):
    p = np.random.default_rng(2).random(300) ** 3
    p[::3], p[1], p[2] = 0.04, 0.0, 1.0
    tests_df = create_small_df(
        spark, [*enumerate(p.tolist()), (300, None)], "id long, p_value double"
    )
    *actual, untested = (
        row.q_value for row in sorted(with_q_values(tests_df).collect())
    )
    ratios = p * len(p) / (p[:, None] >= p).sum(axis=1)
    assert actual == pytest.approx([ratios[p >= p_value].min() for p_value in p])
    assert untested is None


def test_contrasts_detect_true_effect_and_ignore_singleton_noise(spark):
    business_types = (
        ["cafe"] * 30 + ["bar"] * 20 + [f"lone {number}" for number in range(10)]
    )
    lifetimes = pd.DataFrame(
        {
            "place": np.repeat(range(300), len(business_types)),
            "kind": business_types * 300,
        }
    )
    true_effect_filter = "place < 20 and kind == 'bar'"
    days = np.random.default_rng(3).exponential(
        np.where(lifetimes.eval(true_effect_filter), 100, 1_000)
    )
    lifetimes = lifetimes.assign(
        duration_days=days.clip(1, 2_000).astype(int), event=1 * (days < 2_000)
    )
    contrasts_df = with_q_values(
        one_vs_rest_contrasts(_to_spark_df(spark, lifetimes), ["place"], "kind")
    )
    discoveries = contrasts_df.where("q_value <= 0.05").toArrow().to_pandas()
    true_positives = discoveries.query(true_effect_filter)
    assert len(true_positives) >= 18 and (true_positives["hazard_ratio"] > 2).all()
    # Where bars have a raised hazard, cafes do outlast the rest. Elsewhere all hazards are equal.
    assert (
        discoveries.query("place < 20 and kind == 'cafe'")["hazard_ratio"] < 1
    ).all()
    assert len(discoveries.query("place >= 20")) <= 0.05 * len(discoveries)
