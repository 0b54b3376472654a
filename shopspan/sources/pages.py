"""Parsing of raw response pages crawled from the open-data APIs.

A page is *valid* if its payload is well-formed JSON with an array of objects at the service's
records path. Any other page has *failed*; it yields no records and never fails a job.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspan.functions.json_text import is_json, parse_json

# Alternatives to the declared record schema: the map distinguishes missing fields from null ones,
# and the placeholder only checks that a record is an object, skipping its content.
FIELD_MAP_TYPE = "map<string, string>"
_PLACEHOLDER_RECORD_TYPE = "struct<unused: string>"


@dataclass(frozen=True)
class ServiceSpec:
    """A service's response schema. ``subject`` lists the fields of a record's natural key.

    Fields are read as strings regardless of JSON type, except those in ``integers``, which are
    null unless the value is a JSON integer.
    """

    name: str
    fields: tuple[str, ...]
    subject: tuple[str, ...] = ()
    integers: tuple[str, ...] = ()
    envelope: str | None = None
    total_member: str = "list_total_count"
    records_member: str = "row"

    @property
    def record_type(self) -> str:
        types = dict.fromkeys(self.fields, "string") | dict.fromkeys(
            self.integers, "variant"
        )
        return f"struct<{', '.join(f'{field}: {dtype}' for field, dtype in types.items())}>"

    def record_columns(self) -> list[Column]:
        """Return the fields of the ``record`` struct as columns with lowercase names."""

        def extract_field(field: str) -> Column:
            raw = F.col("record")[field]
            if field in self.integers:
                return F.when(F.schema_of_variant(raw) == "BIGINT", raw.try_cast("int"))
            return raw

        return [extract_field(field).alias(field.lower()) for field in self.fields]

    def body_type(self, record_type: str) -> str:
        return f"struct<{self.total_member}: string, {self.records_member}: array<{record_type}>>"

    def body(self, record_type: str) -> Column:
        """Parse the payload into its reported ``total`` and its ``records`` (null on failure)."""
        envelope = self.envelope or self.name
        page = parse_json(
            "payload", f"struct<{envelope}: {self.body_type(record_type)}>"
        )
        return _cast_page_body(page[envelope], record_type)


def _cast_page_body(body: Column, record_type: str) -> Column:
    return body.cast(f"struct<total: string, records: array<{record_type}>>")


# Service and field names match the spelling used by the upstream APIs.
PERMITS = ServiceSpec(
    "LOCALDATA_072405",
    (
        "MGTNO",
        "BPLCNM",
        "UPTAENM",
        "TRDSTATENM",
        "DTLSTATENM",
        "APVPERMYMD",
        "DCBYMD",
        "X",
        "Y",
    ),
    subject=("MGTNO",),
)
AREA_STORES = ServiceSpec(
    "VwsmTrdarStorQq", ("STDR_YYQU_CD", "TRDAR_CD", "SVC_INDUTY_CD", "STOR_CO")
)
AREA_SALES = ServiceSpec(
    "VwsmTrdarSelngQq",
    ("STDR_YYQU_CD", "TRDAR_CD", "SVC_INDUTY_CD", "THSMON_SELNG_AMT"),
    subject=("STDR_YYQU_CD", "TRDAR_CD", "SVC_INDUTY_CD"),
)
AREA_TRAFFIC = ServiceSpec(
    "VwsmTrdarFlpopQq",
    ("STDR_YYQU_CD", "TRDAR_CD", "TOT_FLPOP_CO", "RESDNT_POPLTN_CNT"),
    subject=("STDR_YYQU_CD", "TRDAR_CD"),
)
LIVING_POP = ServiceSpec(
    "SPOP_LOCAL_RESD_JACHI",
    ("YMD", "HH", "CELL_X", "CELL_Y", "SPOP"),
    subject=("YMD", "HH", "CELL_X", "CELL_Y"),
    integers=("HH", "CELL_X", "CELL_Y"),
)
STATIONS = ServiceSpec(
    "subway_station_info", ("station_name", "line_num", "lon", "lat")
)
PORTAL = ServiceSpec(
    "portal",
    ("bizesId", "bizesNm", "indsLclsCd", "lon", "lat"),
    subject=("bizesId",),
    envelope="body",
    total_member="totalCount",
    records_member="items",
)


def _with_parsed_body(pages: DataFrame, body: Column) -> DataFrame:
    # Filters cannot be pushed down through a generator, so each payload is parsed only once.
    parsed_pages = pages.select("*", F.inline_outer(F.array(body)))
    has_only_objects = F.forall("records", lambda record: record.isNotNull())
    return parsed_pages.withColumn(
        "records", F.when(has_only_objects, F.col("records"))
    )


def parse_pages(
    pages: DataFrame, service: ServiceSpec, record_type: str | None = None
) -> DataFrame:
    """Parse one service's pages into ``total`` and ``records``. Failed pages have null records."""
    service_pages = pages.filter(F.col("service") == service.name)
    return _with_parsed_body(
        service_pages, service.body(record_type or service.record_type)
    )


def parse_page_metadata(pages: DataFrame) -> DataFrame:
    """Like ``parse_pages``, but cover all services, even unknown ones, and skip record content."""
    body_json = parse_json("payload", FIELD_MAP_TYPE)[F.col("service")]
    body = _cast_page_body(
        parse_json(body_json, PERMITS.body_type(_PLACEHOLDER_RECORD_TYPE)),
        _PLACEHOLDER_RECORD_TYPE,
    )
    for service in (PERMITS, AREA_STORES, STATIONS, PORTAL):
        body = F.when(
            F.col("service") == service.name, service.body(_PLACEHOLDER_RECORD_TYPE)
        ).otherwise(body)
    return _with_parsed_body(pages, body)


def is_valid_page() -> Column:
    return F.col("records").isNotNull()


def page_outcome() -> Column:
    """Classify a parsed page as 'sound' (valid), 'no_answer', 'not_json' or 'no_records'."""
    return (
        F.when(is_valid_page(), "sound")
        .when(F.col("payload").isNull(), "no_answer")
        .when(is_json("payload"), "no_records")
        .otherwise("not_json")
    )


def drop_valid_payloads(parsed_pages: DataFrame) -> DataFrame:
    """Add ``outcome`` and keep the raw payload only for failed pages, to reduce storage."""
    return parsed_pages.withColumns(
        {
            "outcome": page_outcome(),
            "payload": F.when(~is_valid_page(), F.col("payload")),
        }
    )


def failed_pages(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.filter(~is_valid_page()).drop("total", "records")


def explode_page_records(parsed_pages: DataFrame, *page_columns: str) -> DataFrame:
    """Return one row per ``record``, with its 1-based position in the page as ``record_no``."""
    records = parsed_pages.select(
        *page_columns, F.posexplode("records").alias("record_no", "record")
    )
    return records.withColumn("record_no", F.col("record_no") + 1)
