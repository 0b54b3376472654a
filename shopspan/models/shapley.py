"""Exact Shapley values for a survival model's median lifetime, in months.

The median is a product of one factor per feature. Its mean over a background dataset, with some
features fixed at a row's values, is therefore the product of those features' factors and the
background mean of the remaining factors' product. One aggregation computes these means for all
subsets, so the background can be the full training set at no extra cost per explained row.

When effects differ by business type, the type is attributed first, as in the asymmetric Shapley
values of Frye et al. (2020). Its contribution is the type's mean prediction minus the overall mean,
and the other features use that type's shops as their background. A type with no background shops
falls back to the full background.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspan.models.survival import MedianLifetimeModel, factor
from shopspan.operators.lookup import Lookup


@dataclass(frozen=True)
class Attribution:
    """Column expressions over the output of ``with_factors``, which includes the model's columns.

    ``base_months`` (the mean background prediction) and a row's per-feature ``contributions`` sum
    to its ``survival_months``.
    """

    with_factors: Callable[[DataFrame], DataFrame]
    base_months: Column
    contributions: dict[str, Column]

    @classmethod
    def against(
        cls, background: DataFrame, model: MedianLifetimeModel
    ) -> "Attribution":
        build_attribution = (
            _type_first_attribution
            if model.effects_differ_by_type
            else _symmetric_attribution
        )
        return build_attribution(model.with_factors(background), model)


def _subsets(features: Sequence[str]) -> list[frozenset[str]]:
    sizes = range(len(features) + 1)
    return [
        frozenset(subset) for size in sizes for subset in combinations(features, size)
    ]


def _factor_product(subset: frozenset[str]) -> Column:
    return math.prod(map(factor, sorted(subset)), start=F.lit(1.0))


def _shapley_values(
    features: Sequence[str], value_fn: Callable[[frozenset], Column]
) -> dict[str, Column]:
    """Average each feature's marginal contribution to ``value_fn`` over all feature orderings."""

    def compute_contribution(feature: str) -> Column:
        weighted_marginals = (
            (value_fn(coalition | {feature}) - value_fn(coalition))
            / math.comb(len(features) - 1, len(coalition))
            for coalition in _subsets(features)
            if feature not in coalition
        )
        return sum(weighted_marginals) / len(features)

    return {feature: compute_contribution(feature) for feature in features}


def _symmetric_attribution(
    background: DataFrame, model: MedianLifetimeModel
) -> Attribution:
    subsets = _subsets(model.features)
    means = dict(
        zip(
            subsets,
            background.select(*(F.avg(_factor_product(s)) for s in subsets)).first(),
        )
    )

    @cache
    def value_fn(coalition: frozenset[str]) -> Column:
        return (
            _factor_product(coalition)
            * F.lit(means[subsets[-1] - coalition])
            * F.lit(model.base_months)
        )

    return Attribution(
        model.with_factors,
        value_fn(frozenset()),
        _shapley_values(model.features, value_fn),
    )


def _type_first_attribution(
    background: DataFrame, model: MedianLifetimeModel
) -> Attribution:
    type_col, *other_features = model.features
    subsets = _subsets(other_features)
    overall_means = (
        f"sum(_shops * _means[{i}]) / sum(_shops)" for i in range(len(subsets))
    )
    type_stats = Lookup(
        background.groupBy(type_col).agg(
            F.count("*").alias("_shops"),
            F.sum("survival_months").alias("_months"),
            F.array(*(F.avg(_factor_product(subset)) for subset in subsets)).alias(
                "_means"
            ),
        ),
        means=F.array(*map(F.expr, overall_means)),
        months=F.expr("sum(_months) / sum(_shops)"),
    )

    @cache
    def value_fn(coalition: frozenset[str]) -> Column:
        complement_index = subsets.index(subsets[-1] - coalition)
        complement_mean = F.coalesce(
            F.col("_means")[complement_index],
            F.lit(type_stats.totals["means"][complement_index]),
        )
        return (
            _factor_product(coalition | {type_col})
            * complement_mean
            * F.lit(model.base_months)
        )

    base_months = F.lit(type_stats.totals["months"]).cast("double")
    return Attribution(
        lambda df: type_stats.join(model.with_factors(df), [type_col], null_safe=True),
        base_months,
        {type_col: value_fn(frozenset()) - base_months}
        | _shapley_values(other_features, value_fn),
    )


def explain(
    model: MedianLifetimeModel, df: DataFrame, background: DataFrame
) -> DataFrame:
    """Return one row per input row and ``feature``, with ``feature_value`` and ``contribution``."""
    attribution = Attribution.against(background, model)

    def build_feature_struct(feature: str) -> Column:
        value = F.lit(None) if feature == "business_type" else F.col(feature)
        return F.struct(
            F.lit(feature).alias("feature"),
            value.cast("double").alias("feature_value"),
            attribution.contributions[feature].alias("contribution"),
        )

    return attribution.with_factors(df).select(
        *df.columns,
        F.inline(F.array(*map(build_feature_struct, model.features))),
        attribution.base_months.alias("base_months"),
        "survival_months",
    )
