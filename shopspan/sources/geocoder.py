"""Parsing of raw geocoder responses for road addresses."""

from pyspark.sql import DataFrame

from shopspan.functions.json_text import parse_json

_RESPONSE_SCHEMA = """
    struct<response: struct<status: string, result: struct<point: struct<x: string, y: string>>>>"""


def parse_geocoder_responses(responses: DataFrame) -> DataFrame:
    """Parse rows of ``address``, ``payload`` and ``fetched_at`` into the ``geocodes`` schema.

    Malformed responses are kept with a null status and point.
    """
    parsed_response = parse_json("payload", _RESPONSE_SCHEMA)["response"]
    return responses.withColumn("answer", parsed_response).selectExpr(
        "address", "answer.status", "answer.result.point AS geo_point", "fetched_at"
    )
