"""Score newly crawled stores with a pretrained classifier."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, run_concurrently
from shopspan.jobs import Output, job
from shopspan.models import metrics
from shopspan.models.boosting import Classifier
from shopspan.plans.closure.classifier import closure_prediction_run
from shopspan.plans.collection.assembly import read_crawled_tables
from shopspan.plans.collection.stores import union_store_sources
from shopspan.plans.economy.macro import read_macro
from shopspan.plans.economy.trade_areas import filter_by_quarter
from shopspan.plans.geography.districts import assign_districts, read_districts
from shopspan.plans.master.features import get_feature_names, to_feature_matrix
from shopspan.plans.master.table import CityMeans, build_master, build_macro_lookup
from shopspan.settings import AS_OF, STUDY_QUARTER
from shopspan.sources.tables import create_empty_df

_OUTPUT_FEATURES = ("store_age", "local_competitors", "avg_sales", "pop_density")
_SCHEMA = f"""
    origin string, page_id bigint, record_no int, bas_id string, is_closed int,
    {", ".join(f"{name} double" for name in _OUTPUT_FEATURES)},
    probability double, predicted int, auc double"""


def build_crawl_feature_matrix(
    spark: SparkSession, data_dir: str, as_of: date, quarter: str
) -> DataFrame:
    """Build the feature matrix from landed pages. ``row_no`` is a (page_id, record_no) struct."""
    table_names = ("permits", "portal_stores", "area_sales", "area_traffic")
    tables, districts, macro_lookup = run_concurrently(
        spark,
        lambda: read_crawled_tables(spark, data_dir, table_names),
        lambda: read_districts(spark, data_dir),
        lambda: build_macro_lookup(read_macro(spark, data_dir)),
    )
    permits, portal_stores, sales, traffic = tables.values()
    record_key = F.struct("page_id", "record_no")
    stores = union_store_sources(
        permits.withColumn("ledger_no", record_key),
        portal_stores.withColumn("item_no", record_key),
    )
    means = CityMeans.of(
        filter_by_quarter(sales, quarter), filter_by_quarter(traffic, quarter)
    )
    master = build_master(assign_districts(stores, districts), means, as_of)
    enriched = macro_lookup.join(master, ["open_year"])
    return to_feature_matrix(enriched, get_feature_names(enriched))


@job
def crawl_closure_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    as_of: date = AS_OF,
    quarter: str = STUDY_QUARTER,
) -> DataFrame:
    """Predict closure probabilities for crawled stores with the main job's saved classifier.

    If ``model_dir`` is set, only the pages, districts and yearly series are read. Otherwise, the
    main job runs first and writes to ``training``. Competitor, sales and traffic features come from
    the crawl alone. Crawl data is never used to train the model, whose ``feature_importance`` is
    reported.
    """
    output = Output(spark, "crawl_closure_scoring", out_dir)

    def load_or_train_model() -> Classifier | None:
        if model_dir:
            return Classifier.load(model_dir)
        training_result = closure_prediction_run(
            spark, data_dir, output.path("training"), as_of, quarter
        )
        return (
            None
            if training_result.isEmpty()
            else Classifier.load(output.path("training/model"))
        )

    model, matrix = run_concurrently(
        spark,
        load_or_train_model,
        lambda: build_crawl_feature_matrix(spark, data_dir, as_of, quarter),
    )
    if model is None:
        return create_empty_df(spark, _SCHEMA)
    output.report("feature_importance", model.importances())
    store_cols = ("origin", "row_no.*", "bas_id", "label_closed AS is_closed")
    scored = model.score(matrix).selectExpr(
        *store_cols, *_OUTPUT_FEATURES, "probability", "predicted"
    )
    scored = materialize(scored)
    return scored.withColumn(
        "auc", F.lit(metrics.auc(scored, "is_closed")).cast("double")
    )
