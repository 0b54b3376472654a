"""The random 80/20 train/test split and minimum row count shared by the model jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.functions.sampling import is_held_out
from shopspan.models.boosting import compute_positive_class_weight

MIN_ROWS = 10

# A store in two districts has two master rows; splitting by store keeps both in the same set.
STORE_KEY = ("origin", "row_no")


@dataclass(frozen=True)
class Holdout:
    """A train/test split: rows flagged with ``is_test``, plus the counts needed for training.

    The split is derived from a hash of the keys, so it is not persisted. The input is scanned
    several times.
    """

    rows: DataFrame
    row_count: int
    train_count: int
    train_closed: int

    @classmethod
    def draw(
        cls, df: DataFrame, keys: Sequence[str], closed: str | None = None
    ) -> "Holdout":
        """Split ``df`` by ``keys``. For classification, ``closed`` names the 0/1 label column."""
        is_train = ~F.col("is_test")
        is_closed = F.col(closed) == 1 if closed else F.lit(False)
        df = df.withColumn("is_test", is_held_out(*keys))
        counts = df.select(
            F.count("*"), F.count_if(is_train), F.count_if(is_train & is_closed)
        )
        return cls(df, *counts.first())

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("is_test")

    @property
    def is_enough(self) -> bool:
        return self.row_count >= MIN_ROWS and self.train_count > 0

    @property
    def closed_weight(self) -> float:
        return compute_positive_class_weight(
            self.train_count - self.train_closed, self.train_closed
        )


def sample_pairs(
    test_df: DataFrame, label_col: str, prediction_col: str, sample_size: int = 10
) -> list[dict]:
    """Return actual and predicted values for a deterministic sample of stores."""
    sample = test_df.orderBy(F.hash(*STORE_KEY), *STORE_KEY).take(sample_size)
    return [
        {"actual": row[label_col], "predicted": row[prediction_col]} for row in sample
    ]
