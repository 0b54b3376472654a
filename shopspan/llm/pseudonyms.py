"""Replace PII with format-preserving pseudonyms.

Email addresses, IBANs, card numbers, IP addresses, social security numbers, dates and phone
numbers are replaced with valid values of the same format and length. A pseudonym depends only on
the secret and the value, so equal values map consistently across documents and runs without a
lookup table or a shuffle. Anyone with the secret can reverse the mapping.
"""

from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shopspan.jobs import Job, log
from shopspan.llm.batches import iter_text_slices
from shopspan.llm.feistel import FeistelPermutation
from shopspan.llm.personal_data import pseudonymize_text
from shopspan.llm.tables import limit_arrow_batch_size

# Spark redacts a config value in its logs if the key contains 'secret'.
SECRET_CONFIG_KEY = "spark.shopspan.pseudonymSecret"

_DEMO_SECRET = "public, for trials only"
_PSEUDONYMIZED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def get_session_secret(spark: SparkSession) -> str:
    """Return the session's configured secret, or warn and fall back to the public demo secret."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
    return secret or _DEMO_SECRET


def require_secret(job: Job) -> Job:
    """Wrap ``job`` to exit if no secret is configured, instead of using the public demo secret."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if not spark.conf.get(SECRET_CONFIG_KEY, None):
            raise SystemExit(
                f"shopspan: set {SECRET_CONFIG_KEY} to the key of the pseudonyms"
            )
        return job(spark, *args, **kwargs)

    return wrapper


def _rewritten(secret: str, backwards: bool) -> Column:
    """Build a struct column of the rewritten text (null if no PII is found) and its spans.

    Only texts containing a digit or an at sign are sent to the Python UDF.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    permutation = FeistelPermutation(secret.encode(), backwards)
    schema = StructType.fromDDL(_PSEUDONYMIZED_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def pseudonymize_udf(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice in iter_text_slices(texts):
            results = (
                pseudonymize_text(text, permutation)
                for text in texts[row_slice].to_pylist()
            )
            changes = [(text if spans else None, spans) for text, spans in results]
            chunks.append(pa.array(changes, arrow_type))
        return pa.concat_arrays(chunks)

    candidate_text = F.when(
        F.col("text").rlike("[0-9@]"), F.make_valid_utf8("text")
    ).otherwise("")
    return pseudonymize_udf.asNondeterministic()(candidate_text)


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Return doc_id, pseudonymized ``text`` and ``spans`` (kind, start, end) for each row.

    Numbers with an invalid check digit and invalid dates are left unchanged. Offsets are
    zero-based, end-exclusive and measured in code points.

    Texts are never truncated; null or empty texts are returned unchanged with no spans. Duplicate
    rows and rows with a null or duplicate id are processed independently. Empty input returns no
    rows. Other columns are ignored.
    """
    rewritten_df = limit_arrow_batch_size(docs).select(
        "doc_id", "text", _rewritten(secret, False).alias("new")
    )
    return rewritten_df.select(
        "doc_id", F.coalesce("new.text", "text").alias("text"), "new.spans"
    )


def with_pseudonyms(docs: DataFrame, secret: str, backwards: bool = False) -> DataFrame:
    """Pseudonymize ``text``, keeping all rows and columns; ``backwards`` restores the original."""
    text = F.coalesce(_rewritten(secret, backwards)["text"], "text")
    return limit_arrow_batch_size(docs).withColumn("text", text)
