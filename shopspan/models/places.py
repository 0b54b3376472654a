"""Residual closure risk by location, beyond what a survival model's features explain.

Grid squares of 4 km, 1 km and 250 m each multiply the risk by their ratio of observed to expected
closures, adjusted for the coarser squares. The same pseudo-count is added to both, which shrinks a
square with few shops toward its surroundings. This prior *strength* is chosen per resolution by
negative binomial likelihood, and a resolution whose squares differ only by chance is skipped.

For a shop with an unknown closure date, the expected count itself depends on the location's risk.
Expectation-maximisation resolves this and rescans only those shops; all others are aggregated per
cell once.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, materialize_with_metrics
from shopspan.functions.grid import CELL_COLUMNS, point_to_cell
from shopspan.jobs import log
from shopspan.models.lifetime import LifetimeModel, fit_lifetime_model
from shopspan.models.survival import MedianLifetimeModel, factor
from shopspan.operators.lookup import Lookup
from shopspan.sources import files
from shopspan.sources.publishing import current, publish

RISK_COLUMN = "place_risk"
# Side lengths of the squares in cells, from coarse to fine.
SQUARE_WIDTHS = (16, 4, 1)

_PRIOR_STRENGTHS = [2.0**power for power in range(-1, 13)]
# Each prior strength adds a parameter, so it must improve the log-likelihood by this much (AIC).
_MIN_GAIN = 1.0
_MAX_ITERATIONS = 30
_TOLERANCE = 2e-3

_SQUARE_KEYS = ["square_x", "square_y"]
_SQUARE_SCHEMA = "square_x bigint, square_y bigint, square_risk double"
_COUNT_COLUMNS = ("store_count", "closures", "expected_closures")


def _square(width: int) -> dict[str, Column]:
    return {
        name: F.floor(F.col(cell) / width)
        for name, cell in zip(_SQUARE_KEYS, CELL_COLUMNS)
    }


def sql_log_gamma(value: str) -> str:
    """Build SQL for the log-gamma of a positive value, using Stirling's series at ``value + 8``."""
    z = f"({value} + 8D)"
    series = f"(1 - (1 - 2 / (7 * {z} * {z})) / (30 * {z} * {z})) / (12 * {z})"
    rising_factorial = " * ".join(f"({value} + {shift}D)" for shift in range(8))
    return f"(({z} - 0.5D) * ln({z}) - {z} + {math.log(math.tau) / 2!r}D + {series} - ln({rising_factorial}))"


def _log_likelihood_gain(strength: float) -> Column:
    """Return the log-likelihood gain from gamma-distributed risks, aggregated over squares."""
    posterior_shape = f"(closures + {strength}D)"
    log_normaliser = strength * math.log(strength) - math.lgamma(strength)
    return F.expr(
        f"coalesce(sum({sql_log_gamma(posterior_shape)} - {posterior_shape} * ln(due + {strength}D) + due + {log_normaliser!r}D), 0)"
    )


def _apply_square_risk(df: DataFrame, width: int, squares: Lookup) -> DataFrame:
    joined_df = squares.join(df.withColumns(_square(width)), _SQUARE_KEYS)
    risk = F.expr(f"{RISK_COLUMN} * coalesce(square_risk, 1)")
    return joined_df.withColumn(RISK_COLUMN, risk).select(df.columns)


@dataclass(frozen=True)
class PlaceRisks:
    """Prior ``strengths`` and risk lookups (``squares``), keyed by the selected square widths."""

    strengths: dict[int, float]
    squares: dict[int, Lookup]

    @classmethod
    def of_cells(cls, cells_df: DataFrame) -> "PlaceRisks":
        """Estimate risks from each cell's ``closures`` and ``expected_closures``."""
        strengths = {}
        lookups = {}
        cells_df = cells_df.withColumn(RISK_COLUMN, F.lit(1.0))
        for width in SQUARE_WIDTHS:
            per_square = cells_df.withColumns(_square(width)).groupBy(_SQUARE_KEYS)
            adjusted_expected = F.expr(f"sum(expected_closures * {RISK_COLUMN}) AS due")
            squares_df, metrics = materialize_with_metrics(
                per_square.agg(F.sum("closures").alias("closures"), adjusted_expected),
                gains=F.array(*map(_log_likelihood_gain, _PRIOR_STRENGTHS)),
            )
            gain, strength = max(zip(metrics["gains"], _PRIOR_STRENGTHS))
            if gain > _MIN_GAIN:
                risk = f"(closures + {strength}D) / (due + {strength}D) AS square_risk"
                strengths[width] = strength
                lookups[width] = Lookup(squares_df.selectExpr(*_SQUARE_KEYS, risk))
                cells_df = _apply_square_risk(cells_df, width, lookups[width])
        return cls(strengths, lookups)

    def with_risk(self, df: DataFrame) -> DataFrame:
        """Add ``place_risk`` for each row's cell, defaulting to 1 for unseen locations."""
        df = df.withColumn(RISK_COLUMN, F.lit(1.0))
        for width, squares in self.squares.items():
            df = _apply_square_risk(df, width, squares)
        return df


def _expected_closures() -> Column:
    """Return the expected final cumulative hazard, given that it lies in [``low``, ``high``]."""
    hazard_range = f"(high - low) * {RISK_COLUMN}"
    fraction = f"if({hazard_range} < 1e-6, 0.5D, 1 / ({hazard_range}) - 1 / expm1({hazard_range}))"
    return F.expr(f"low + (high - low) * {fraction}")


def _aggregate_by_cell(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy(CELL_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
    )


def fit_place_risks(
    model: MedianLifetimeModel, shops: DataFrame
) -> tuple[PlaceRisks, DataFrame]:
    """Fit the location risks unexplained by ``model`` and return them with the per-cell counts.

    ``shops`` needs the model's features, ``x``, ``y`` and the bounds ``y_lower`` and ``y_upper``.
    The counts are ``store_count``, ``closures`` and ``expected_closures`` at an average location.
    """
    has_closed = F.col("y_upper") < math.inf
    last_observed_age = F.when(has_closed, F.col("y_upper")).otherwise(F.col("y_lower"))
    lifetimes_df = materialize(
        model.with_factors(shops.withColumns(point_to_cell())).select(
            *CELL_COLUMNS,
            F.lit(1).cast("long").alias("store_count"),
            has_closed.cast("long").alias("closures"),
            F.coalesce(model.hazard_until(F.col("y_lower")), F.lit(0.0)).alias("low"),
            F.coalesce(model.hazard_until(last_observed_age), F.lit(0.0)).alias("high"),
        )
    )
    lifetimes_df = lifetimes_df.withColumn(RISK_COLUMN, F.lit(1.0)).withColumn(
        "expected_closures", _expected_closures()
    )
    fixed_counts_df = _aggregate_by_cell(lifetimes_df.filter("high <= low"))
    undated_df = lifetimes_df.filter("high > low")
    for _ in range(_MAX_ITERATIONS):
        cells_df = _aggregate_by_cell(
            fixed_counts_df.union(undated_df.select(fixed_counts_df.columns))
        )
        risks = PlaceRisks.of_cells(cells_df)
        updates = {
            "before": F.col("expected_closures"),
            "expected_closures": _expected_closures(),
        }
        undated_df, metrics = materialize_with_metrics(
            risks.with_risk(undated_df).withColumns(updates),
            moved=F.expr(
                "try_divide(sum(abs(expected_closures - before)), sum(before))"
            ),
        )
        if (metrics["moved"] or 0) < _TOLERANCE:
            break
    else:
        log.warning("the places' risks still moved after %d passes", _MAX_ITERATIONS)
    return risks, cells_df


@dataclass(frozen=True)
class PlacedModel(MedianLifetimeModel):
    """A Weibull model whose hazard is multiplied by the location risk at a row's ``x`` and ``y``.

    Only under the Weibull distribution does a hazard ratio scale all lifetimes by the same factor.
    """

    base: LifetimeModel
    risks: PlaceRisks

    def __post_init__(self) -> None:
        if self.base.distribution != "weibull":
            raise ValueError("the risks of places need the Weibull distribution")

    @property
    def shape(self) -> float | None:
        return self.base.shape

    @property
    def base_months(self) -> float | None:
        return self.base.base_months

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.base.features, RISK_COLUMN)

    @property
    def effects_differ_by_type(self) -> bool:
        return self.base.effects_differ_by_type

    def with_factors(self, df: DataFrame) -> DataFrame:
        risk_df = self.risks.with_risk(df.withColumns(point_to_cell()))
        return (
            self.base.with_factors(
                risk_df.select(*df.drop(RISK_COLUMN).columns, RISK_COLUMN)
            )
            .withColumn(
                f"factor_{RISK_COLUMN}", F.exp(-F.log(RISK_COLUMN) / F.lit(self.shape))
            )
            .withColumn(
                "survival_months", F.col("survival_months") * factor(RISK_COLUMN)
            )
        )

    def hazard_until(self, months: Column | float) -> Column:
        return self.base.hazard_until(months)

    def save(self, path: str) -> None:
        """Publish the ``base`` model and the risk table for each square width to ``path``."""
        spark = self.base.types.table.sparkSession

        def write(folder: str) -> None:
            self.base.save(f"{folder}/base")
            for width, squares in self.risks.squares.items():
                squares.table.write.parquet(f"{folder}/squares_{width}")
            files.write_text(
                spark, f"{folder}/strengths.json", json.dumps(self.risks.strengths)
            )

        publish(spark, path, write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PlacedModel":
        folder = current(spark, path)
        raw_strengths = json.loads(files.read_text(spark, f"{folder}/strengths.json"))
        strengths = {int(width): strength for width, strength in raw_strengths.items()}
        squares = {
            width: Lookup(
                spark.read.schema(_SQUARE_SCHEMA).parquet(f"{folder}/squares_{width}")
            )
            for width in strengths
        }
        return cls(
            LifetimeModel.load(spark, f"{folder}/base"), PlaceRisks(strengths, squares)
        )


def fit_placed_model(shops: DataFrame) -> PlacedModel:
    """Fit a curved Weibull model to the lifetime bounds, then fit the residual location risks."""
    base_model = fit_lifetime_model(shops, curved=True)
    return PlacedModel(base_model, fit_place_risks(base_model, shops)[0])
