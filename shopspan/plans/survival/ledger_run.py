"""End-to-end survival pipeline, from the raw permit ledger to a saved, backtested model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, spread
from shopspan.functions.text import address_key, parse_date
from shopspan.jobs import Output, job
from shopspan.operators.concordance import concordance
from shopspan.operators.lookup import join_lookup
from shopspan.operators.projection import is_in_bounds, with_xy
from shopspan.operators.versions import latest_per_key
from shopspan.plans.collection.ledger import (
    HAS_PERMIT_NUMBER,
    PERMIT_VERSION_COLUMNS,
    with_permit_wgs84,
)
from shopspan.plans.collection.stores import permit_is_closed
from shopspan.plans.geography.geocoding import get_best_geocodes
from shopspan.plans.places.surroundings import (
    PROXIMITY_FEATURES,
    read_projected_poi,
    with_proximity_features,
)
from shopspan.plans.survival.labels import is_opened_since, with_labels
from shopspan.plans.survival.training import train_and_save
from shopspan.settings import AS_OF, CUTOFF_YEAR
from shopspan.sources.exports import export_parquet
from shopspan.sources.tables import read_table

_SHOP_COLUMNS = ("mgtno", "business_type", "lon", "lat", "geocoded")


def build_shops_from_permits(permits: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Build shops from each permit's latest version, geocoding those with missing coordinates."""
    parsed_permits = permits.filter(HAS_PERMIT_NUMBER).select(
        "mgtno",
        *PERMIT_VERSION_COLUMNS,
        "x",
        "y",
        F.col("uptaenm").alias("business_type"),
        address_key("rdnwhladdr").alias("address"),
        parse_date("apvpermymd").alias("open_date"),
        parse_date("dcbymd").alias("close_date"),
        (permit_is_closed() == 1).alias("is_closed"),
    )
    latest_permits = latest_per_key(
        parsed_permits, ["mgtno"], PERMIT_VERSION_COLUMNS
    ).drop(*PERMIT_VERSION_COLUMNS)
    shops = materialize(
        with_permit_wgs84(latest_permits).withColumn("geocoded", F.isnull("lon"))
    )
    best_geocodes = get_best_geocodes(geocodes).withColumnRenamed("lng", "lon")
    geocoded_shops = join_lookup(
        shops.filter("geocoded").drop("lon", "lat"), best_geocodes, ["address"], "inner"
    )
    located_shops = (
        shops.filter("NOT geocoded").unionByName(geocoded_shops).drop("address")
    )
    return with_xy(located_shops.filter(is_in_bounds("lon", "lat")))


@job
def ledger_survival_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff_year: int = CUTOFF_YEAR,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build ``features`` from the raw ledger, then train, save and backtest a ``model``.

    Trains on the business type and all five proximity features of shops opened before
    ``cutoff_year``. Returns every geolocated shop with a positive duration, with its predicted
    median lifetime and the test set C-index. Returns no rows if the training set has no closures.
    """
    output = Output(spark, "ledger_survival_run", out_dir)
    shops = build_shops_from_permits(
        *(read_table(spark, data_dir, name) for name in ("permits", "geocodes"))
    )
    enriched_shops = with_proximity_features(
        spread(materialize(shops), "mgtno"), read_projected_poi(spark, data_dir)
    )
    labels = (
        "duration_days",
        "duration",
        "event",
        is_opened_since(cutoff_year).alias("is_test"),
    )
    features = with_labels(enriched_shops, as_of).select(
        *_SHOP_COLUMNS, *labels, *PROXIMITY_FEATURES
    )
    features = export_parquet(features, output.path("features"))

    model = train_and_save(
        features.filter("NOT is_test"), output.path("model"), PROXIMITY_FEATURES
    )
    predictions = model.with_factors(features if model.is_fitted else features.limit(0))
    backtest = concordance(predictions.filter("is_test"), "survival_months").first()
    output.report("backtest", {"cutoff_year": cutoff_year, **backtest.asDict()})
    c_index = F.lit(backtest.c_index).cast("double").alias("c_index")
    return predictions.select(*features.columns, "survival_months", c_index).drop(
        "duration_days"
    )
