"""Build model inputs from the master table, excluding columns that cause target leakage."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.functions.text import finite_or_null, parse_number
from shopspan.jobs import Output, job
from shopspan.plans.master.table import MASTER_KEY, master_with_macro
from shopspan.settings import AS_OF, STUDY_QUARTER

# Ids, names, coordinates, dates and outcomes. The end date alone would leak the closure label.
NON_FEATURE_COLUMNS = frozenset(
    {
        *MASTER_KEY,
        *("store_id", "store_name"),
        *("lon", "lat", "x", "y", "source_epsg"),
        *("permit_ymd", "close_ymd", "open_date", "close_date", "end_date"),
        *("is_closed", "survival_months", "label_closed", "label_months"),
    }
)
LABELS = {"label_closed": "is_closed", "label_months": "survival_months"}

# Features that do not depend on a yearly time series.
STORE_FEATURES = [
    "local_competitors",
    "store_age",
    "saturation",
    "avg_sales",
    "pop_density",
    "sales_per_store",
]


def get_feature_names(
    df: DataFrame, excluded: frozenset[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return all non-excluded columns, so that new master columns become features by default."""
    return [name for name in df.columns if name not in excluded]


def to_feature_matrix(
    df: DataFrame,
    features: Sequence[str],
    labels: Mapping[str, str] = LABELS,
    keys: Sequence[str] = MASTER_KEY,
) -> DataFrame:
    """Select ``keys``, features as doubles and labels as integers. Missing values become 0."""
    dtypes = dict(df.dtypes)
    missing = [target for target in labels.values() if target not in dtypes]
    if missing:
        raise ValueError(f"target column missing: {', '.join(missing)}")

    def to_double(name: str) -> Column:
        is_string = dtypes[name] == "string"
        value = (
            parse_number(name)
            if is_string
            else finite_or_null(F.col(name).cast("double"))
        )
        return F.coalesce(value, F.lit(0.0))

    return df.select(
        *keys,
        *(to_double(name).alias(name) for name in features),
        *(to_double(target).cast("int").alias(name) for name, target in labels.items()),
    )


def read_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    quarter: str = STUDY_QUARTER,
) -> DataFrame:
    enriched = master_with_macro(spark, data_dir, as_of, quarter)
    return to_feature_matrix(enriched, get_feature_names(enriched))


@job
def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    quarter: str = STUDY_QUARTER,
) -> DataFrame:
    """Convert the enriched master table to numeric features with closure and survival labels."""
    matrix = read_feature_matrix(spark, data_dir, as_of, quarter)
    Output(spark, "feature_matrix", out_dir).report(
        "features", get_feature_names(matrix)
    )
    return matrix
