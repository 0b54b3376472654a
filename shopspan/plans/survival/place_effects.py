"""Spatial effects: closure risk not explained by business type, competitors or subway distance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopspan.execution import run_concurrently
from shopspan.functions.grid import CELL_SIZE_M
from shopspan.jobs import Output, job
from shopspan.models.lifetime import fit_lifetime_model
from shopspan.models.places import PlacedModel, fit_place_risks, fit_placed_model
from shopspan.models.shapley import explain
from shopspan.plans.survival.bounded_fits import CANDIDATE_MODELS, with_censoring_bounds
from shopspan.plans.survival.comparison import compute_paired_gains
from shopspan.plans.survival.requests import get_valid_sites
from shopspan.plans.survival.training import City
from shopspan.settings import AS_OF, CUTOFF_YEAR
from shopspan.sources.exports import export_parquet
from shopspan.sources.tables import read_repartitioned


def _load_shops_with_bounds(city: City, as_of: date) -> DataFrame:
    return with_censoring_bounds(
        city.training_shops(as_of, more=["close_date", "x", "y"])
    )


@job
def place_risk_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write each cell's residual risk to ``place_layer`` and save a ``model`` that includes it.

    A ``place_risk`` of 1.2 means 20% more closures than expected for shops with the same features.
    The ``strengths`` report gives the shrinkage strength for each grid size (in metres) with
    variation beyond noise: the closure count at which a cell's own data outweighs the wider area's.
    """
    output = Output(spark, "place_risk_map", out_dir)
    shops = _load_shops_with_bounds(City.read(spark, data_dir), as_of)
    base_model = fit_lifetime_model(shops, curved=True)
    risks, cells = fit_place_risks(base_model, shops)
    PlacedModel(base_model, risks).save(output.path("model"))
    output.report(
        "strengths",
        {
            int(width * CELL_SIZE_M): strength
            for width, strength in risks.strengths.items()
        },
    )
    return export_parquet(risks.with_risk(cells), output.path("place_layer"))


@job
def place_risk_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff_year: int = CUTOFF_YEAR,
    confidence: float = 0.95,
    as_of: date = AS_OF,
) -> DataFrame:
    """Test whether spatial effects fitted on the training set improve test set predictions.

    Returns one row per metric, as in ``survival_model_gains``.
    """
    shops = City.read(spark, data_dir).training_shops(as_of, more=["x", "y"])
    fitters = {
        "curved_weibull": CANDIDATE_MODELS["curved_weibull"],
        "with_places": fit_placed_model,
    }
    return compute_paired_gains(shops, fitters, cutoff_year, confidence)


@job
def place_request_explanations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Attribute each request's predicted lifetime, in months, to its features and spatial effect.

    Loads the model saved by ``place_risk_map`` from ``model_dir``, or trains a new one.
    """
    city = City.read(spark, data_dir)
    shops, sites = run_concurrently(
        spark,
        lambda: _load_shops_with_bounds(city, as_of),
        lambda: city.describe(
            get_valid_sites(read_repartitioned(spark, data_dir, "predict_requests"))
        ),
    )
    model = PlacedModel.load(spark, model_dir) if model_dir else fit_placed_model(shops)
    value_columns = ("feature_value", "contribution", "base_months", "survival_months")
    return explain(model, sites, shops).select(
        "request_id", "feature", "business_type", *value_columns
    )
