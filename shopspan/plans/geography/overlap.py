"""Match portal stores to the permit ledger by name and location, as the sources share no id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, run_concurrently
from shopspan.functions.text import empty_to_null
from shopspan.jobs import job
from shopspan.operators.lookup import Lookup, join_lookup
from shopspan.plans.collection.stores import read_stores
from shopspan.plans.geography.coordinates import project_stores_with_coordinates

_NAME_LOCATION_KEY = ["name", "x", "y"]
_CLOSED_FLAG_BY_COUNT_COLUMN = {"open_permits": 0, "closed_permits": 1}


def with_name_match_counts(
    stores: DataFrame, permits: DataFrame, metres: float
) -> DataFrame:
    """Add counts of open and closed ``permits`` with the same ``name`` within ``metres``.

    Both sides are reduced to distinct names and locations, then equi-joined on name and grid cell.
    Cells are as wide as the search diameter, so even chain names only produce nearby pairs.
    """
    cell_size = max(2 * metres, 1.0)
    count_exprs = (
        F.count_if(F.col("is_closed") == flag).alias(name)
        for name, flag in _CLOSED_FLAG_BY_COUNT_COLUMN.items()
    )
    permit_counts = (
        permits.dropna(subset="name").groupBy(*_NAME_LOCATION_KEY).agg(*count_exprs)
    )
    permit_counts = permit_counts.withColumns(
        {f"square_{axis}": F.floor(F.col(axis) / cell_size) for axis in "xy"}
    )
    permit_lookup, stores = run_concurrently(
        stores.sparkSession,
        lambda: Lookup(
            permit_counts.withColumnsRenamed({"x": "permit_x", "y": "permit_y"})
        ),
        lambda: materialize(stores),
    )

    search_cells = stores.select(*_NAME_LOCATION_KEY).dropna().distinct()
    for axis in "xy":
        cell_bounds = (
            F.floor((F.col(axis) + offset) / cell_size) for offset in (-metres, metres)
        )
        search_cells = search_cells.withColumn(
            f"square_{axis}", F.explode(F.sequence(*cell_bounds))
        )
    is_within_radius = F.expr("hypot(x - permit_x, y - permit_y)") <= metres
    matches = permit_lookup.join(
        search_cells, ["name", "square_x", "square_y"], "inner", where=is_within_radius
    )
    match_counts = matches.groupBy(*_NAME_LOCATION_KEY).agg(
        *(F.sum(name).alias(name) for name in _CLOSED_FLAG_BY_COUNT_COLUMN)
    )
    return join_lookup(stores, match_counts, _NAME_LOCATION_KEY).fillna(
        0, list(_CLOSED_FLAG_BY_COUNT_COLUMN)
    )


@job
def source_overlap(
    spark: SparkSession, data_dir: str, metres: float = 10.0
) -> DataFrame:
    """Count nearby same-name permit rows for each national portal food store with coordinates.

    The master table does not deduplicate across sources. A store with ``outcome`` 'also_open' is
    counted twice, and one with 'closed_in_ledger' is labelled both open and closed. The rest are
    'only_listed'. Name matching ignores spaces and case.
    """
    normalized_name = empty_to_null(F.lower(F.replace("store_name", F.lit(" "))))
    stores = (
        project_stores_with_coordinates(read_stores(spark, data_dir))
        .filter("x IS NOT NULL")
        .withColumn("name", normalized_name)
    )
    portal_stores = stores.filter("origin = 'portal'").select(
        "row_no", "store_id", *_NAME_LOCATION_KEY
    )
    outcome = (
        F.when(F.col("open_permits") > 0, "also_open")
        .when(F.col("closed_permits") > 0, "closed_in_ledger")
        .otherwise("only_listed")
    )
    return with_name_match_counts(
        portal_stores, stores.filter("origin = 'permit'"), metres
    ).select(
        F.col("row_no").alias("item_no"),
        "store_id",
        *_CLOSED_FLAG_BY_COUNT_COLUMN,
        outcome.alias("outcome"),
    )
