"""Score prediction requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from shopspan.execution import materialize
from shopspan.jobs import Output, job
from shopspan.models.lifetime import load_model
from shopspan.models.survival import MedianLifetimeModel, fit_survival_model
from shopspan.plans.survival.requests import rejection_reason, get_valid_sites
from shopspan.plans.survival.training import City
from shopspan.sources.keyed_table import KeyedTable
from shopspan.sources.publishing import is_published
from shopspan.sources.tables import FILES_PER_BATCH, stream_table
from shopspan.streaming.runner import run_available_now

_ANSWER_SCHEMA = """
    request_id bigint, requested_at timestamp, is_valid boolean, cnt_competitor_500m bigint,
    dist_nearest_subway double, survival_months double, survival_probability_1y double,
    survival_probability_3y double, risk_level string"""


def first_deliveries(delivered: DataFrame) -> DataFrame:
    """Deduplicate requests by ID. All IDs stay in state to catch arbitrarily late duplicates."""
    return delivered.dropDuplicates(["request_id"])


class RequestScorer:
    """Score ``first_deliveries`` and upsert into ``answers``. Invalid requests get null scores."""

    def __init__(
        self, spark: SparkSession, folder: str, city: City, model: MedianLifetimeModel
    ):
        self._city, self._model = city, model
        self._answers = KeyedTable(
            spark, f"{folder}/answers", _ANSWER_SCHEMA, ["request_id"]
        )

    def __call__(self, requests: DataFrame, batch_id: int) -> None:
        requests = materialize(requests)
        predictions = self._model.predict(
            self._city.describe(get_valid_sites(requests))
        )
        is_valid = rejection_reason().isNull().alias("is_valid")
        validation_results = requests.select("request_id", "requested_at", is_valid)
        self._answers.upsert(
            validation_results.join(predictions, "request_id", "left"), batch_id
        )

    def answers(self) -> DataFrame:
        return self._answers.read()


@job
def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream scoring requests, processing each exactly once and rejecting invalid ones.

    Loads the model from ``model_dir``. If omitted, the first run trains a model and saves it to
    ``model`` in the output folder, and restarts reuse it.
    """
    output = Output(spark, "stream_request_scoring", out_dir)
    city = City.read(spark, data_dir)
    if model_dir is None:
        model_dir = output.path("model")
        if not is_published(spark, model_dir):
            fit_survival_model(city.training_shops()).save(model_dir)
    city.competitors.store_by_tile(output.path("competitors"))
    scorer = RequestScorer(spark, output.folder, city, load_model(spark, model_dir))
    requests = stream_table(spark, data_dir, "predict_requests", files_per_batch)
    run_available_now(first_deliveries(requests), scorer, output.folder)
    return scorer.answers()
