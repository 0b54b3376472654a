"""Map layers for stores and points of interest, with summaries for each requested viewport."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import run_concurrently
from shopspan.functions.zorder import BoundingBox
from shopspan.jobs import Output, job
from shopspan.operators.box_summaries import summarise_boxes
from shopspan.operators.lookup import join_lookup
from shopspan.operators.projection import is_in_bounds
from shopspan.sources.area_tables import write_by_area
from shopspan.sources.tables import read_table

# Table name and category column for each map layer.
LAYERS = {"stores": "business_type", "poi": "poi_type"}
VIEWPORT_HALF_WIDTH_DEGREES = 1 / 256


def build_viewports(
    requests: DataFrame, reach: float = VIEWPORT_HALF_WIDTH_DEGREES
) -> DataFrame:
    """Build a bounding box extending ``reach`` degrees around each distinct in-bounds request."""
    lng, lat = F.col("lng"), F.col("lat")
    bbox = BoundingBox(lng - reach, lat - reach, lng + reach, lat + reach)
    viewports = requests.filter(is_in_bounds("lng", "lat")).withColumns(bbox._asdict())
    return viewports.select("request_id", *BoundingBox._fields).distinct()


def summarize_viewports(
    viewports: DataFrame, layers: dict[str, DataFrame]
) -> DataFrame:
    """Return one row per viewport and layer, even if empty. Identical boxes are computed once."""
    layer_points = (
        df.filter(is_in_bounds("lon", "lat")).select(
            F.lit(name).alias("layer"),
            "id",
            F.col(LAYERS[name]).alias("kind"),
            "lon",
            "lat",
        )
        for name, df in layers.items()
    )
    summaries = summarise_boxes(viewports, reduce(DataFrame.union, layer_points))
    viewport_layers = viewports.withColumn("layer", F.explode(F.lit(list(layers))))
    joined = join_lookup(viewport_layers, summaries, [*BoundingBox._fields, "layer"])
    return joined.drop(*BoundingBox._fields).fillna(0, ["row_count", "type_count"])


@job
def viewport_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reach: float = VIEWPORT_HALF_WIDTH_DEGREES,
) -> DataFrame:
    """Write ``stores`` and ``poi`` for bounding-box queries and summarize requested viewports."""
    output = Output(spark, "viewport_lookup", out_dir)
    write_tasks = (
        partial(write_by_area, read_table(spark, data_dir, name), output.path(name))
        for name in LAYERS
    )
    viewports = build_viewports(read_table(spark, data_dir, "predict_requests"), reach)
    return summarize_viewports(
        viewports, dict(zip(LAYERS, run_concurrently(spark, *write_tasks)))
    )
