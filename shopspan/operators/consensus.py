"""Outlier-resistant consensus location per key, using grid-based voting.

A mean is sensitive to a single outlier, and a medoid needs all pairwise distances. Instead, votes
are counted per grid square, and a square's support is the total over its 3x3 neighbourhood. Every
step uses partial aggregation, so even a hot key shuffles only one row per task and position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SQUARE_M = 50.0


def find_consensus_points(
    votes: DataFrame, key: str, square_m: float = SQUARE_M
) -> DataFrame:
    """Return the total ``votes`` and the best square's ``support`` and ``point`` per ``key``.

    Each vote has a unique ``serial`` number and a ``point`` struct with ``x`` and ``y`` in metres.
    Squares are ranked by support, then by their own vote count, and the best square's most frequent
    point is returned. Ties are broken by the highest serial.
    """
    point_counts = votes.groupBy(key, "point").agg(
        F.count("*").alias("votes"), F.max("serial").alias("serial")
    )
    grid_cols = (
        F.floor(F.col(f"point.{axis}") / square_m).alias(f"square_{axis}")
        for axis in "xy"
    )
    square_agg_expr = """struct(sum(votes) AS votes, max(serial) AS serial,
        max_by(point, struct(votes, serial)) AS point) AS own"""
    return (
        point_counts.groupBy(key, *grid_cols)
        .agg(F.expr(square_agg_expr))
        .selectExpr("*", "explode(array(-1, 0, 1)) AS east")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS north")
        .groupBy(key, F.expr("square_x + east"), F.expr("square_y + north"))
        .agg(
            F.sum("own.votes").alias("support"),
            F.expr("max(if(east = 0 AND north = 0, own, NULL)) AS own"),
        )
        .filter("own IS NOT NULL")
        .groupBy(key)
        .agg(
            F.sum("own.votes").alias("votes"),
            F.max("support").alias("support"),
            F.expr(
                "max_by(own.point, struct(support, own.votes, own.serial)) AS point"
            ),
        )
    )
