"""Mean imputation for masked values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.operators.lookup import Lookup


def fill_with_means(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Impute nulls in ``value_col`` with the group mean, falling back to the overall mean.

    The overall mean is computed after group imputation. Rows with a null in ``group_cols`` belong
    to no group. The new ``filled_from`` column records the source: 'own', 'group' or 'overall'.
    """
    has_group_keys = F.expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in group_cols)
    )
    filled_count = F.when(has_group_keys, F.count("*")).otherwise(F.count(value_col))
    per_group = df.groupBy(*group_cols).agg(
        F.avg(value_col).alias("_mean"), filled_count.alias("_filled")
    )
    # Imputation preserves each group's mean, so the overall mean is their weighted average.
    means = Lookup(
        per_group.filter("_mean IS NOT NULL"),
        overall=F.expr("try_divide(sum(_mean * _filled), sum(_filled))"),
    )
    overall_mean = F.lit(means.totals["overall"]).cast("double")
    source = (
        F.when(F.col(value_col).isNotNull(), "own")
        .when(F.col("_mean").isNotNull(), "group")
        .otherwise("overall")
    )
    filled_cols = {
        "filled_from": source,
        value_col: F.coalesce(value_col, "_mean", overall_mean),
    }
    return means.join(df, group_cols).withColumns(filled_cols).drop("_mean", "_filled")
