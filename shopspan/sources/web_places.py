"""Places that web pages declare in machine-readable form.

Two conventions are read: schema.org JSON-LD blocks, and the position meta tags of Open Graph, geo
and ICBM. Everything is a built-in expression over the whole page, so no row leaves the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspan.functions.json_text import parse_json
from shopspan.functions.text import empty_to_null, parse_number

# schema.org types, and the kind of point of interest that each one is.
POI_TYPES = {
    "BankOrCreditUnion": "bank",
    "BusStation": "bus_stop",
    "BusStop": "bus_stop",
    "ChildCare": "kindergarten",
    "ElementarySchool": "school",
    "GroceryStore": "mart",
    "HighSchool": "school",
    "MiddleSchool": "school",
    "MovieTheater": "cinema",
    "Park": "park",
    "Pharmacy": "pharmacy",
    "Preschool": "kindergarten",
    "School": "school",
    "SubwayStation": "subway",
}

# The entities that HTML escaping produces; the ampersand has to be restored last.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&amp;": "&",
}

_HTML_COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|\z)"
_JSON_LD_PATTERN = (
    r"(?is)<script\b[^<>]*application/ld\+json[^<>]*>(.*?)(?:</script|\z)"
)
_META_TAG_PATTERN = r"(?i)<meta\b[^<>]*>"
_TITLE_PATTERN = r"(?i)<title\b[^<>]*>([^<]*)"


def _extract_meta_content(*names: str) -> Column:
    """The content of the first meta tag with one of the names, its attributes in any order."""
    choices = "|".join(name.replace(".", r"\.") for name in names)
    named = rf"""(?=[^<>]*\b(?:name|property)\s*=\s*["']?(?:{choices})["'\s/>])"""
    tag = rf"""(?is)<meta\b{named}[^<>]*\bcontent\s*=\s*(["'])(.*?)\1"""
    return empty_to_null(F.regexp_extract("meta_tags", tag, 2))


def _normalize_text(text: Column) -> Column:
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return empty_to_null(F.trim(F.regexp_replace(text, r"\s+", " ")))


def _place(
    markup: str, poi_type: Column, name: Column, lon: Column, lat: Column
) -> Column:
    return F.struct(
        F.lit(markup).alias("markup"),
        poi_type.alias("poi_type"),
        _normalize_text(name).alias("poi_name"),
        parse_number(lon).alias("lon"),
        parse_number(lat).alias("lat"),
    )


def _as_array(value: Column) -> Column:
    """JSON-LD allows one value wherever it allows a list."""
    return F.coalesce(value.try_cast("array<variant>"), F.array(value))


def _parse_json_ld_nodes(block: Column) -> Column:
    document = parse_json(block, "variant")
    return _as_array(
        F.coalesce(F.try_variant_get(document, "$['@graph']", "variant"), document)
    )


def _extract_json_ld_place(node: Column) -> Column:
    def text(path: str) -> Column:
        return F.try_variant_get(node, f"$.{path}", "string")

    poi_types = F.map_from_arrays(
        F.lit(list(POI_TYPES)), F.lit(list(POI_TYPES.values()))
    )
    kinds = F.transform(
        _as_array(F.try_variant_get(node, "$['@type']", "variant")),
        lambda kind: F.try_element_at(
            poi_types, F.substring_index(kind.cast("string"), "/", -1)
        ),
    )
    lon, lat = (
        F.coalesce(text(f"geo.{axis}"), text(axis))
        for axis in ("longitude", "latitude")
    )
    return _place("json_ld", F.get(F.array_compact(kinds), 0), text("name"), lon, lat)


def _extract_meta_tag_place() -> Column:
    lat_lon = F.split(_extract_meta_content("geo.position", "ICBM"), "[;,]")
    return _place(
        "meta_tags",
        F.lit(None).cast("string"),
        F.coalesce(
            _extract_meta_content("geo.placename"),
            _extract_meta_content("og:title"),
            F.regexp_extract("html", _TITLE_PATTERN, 1),
        ),
        F.coalesce(
            _extract_meta_content("place:location:longitude", "og:longitude"),
            F.get(lat_lon, 1),
        ),
        F.coalesce(
            _extract_meta_content("place:location:latitude", "og:latitude"),
            F.get(lat_lon, 0),
        ),
    )


def extract_places(pages: DataFrame) -> DataFrame:
    """One row per page and declared place, with the ``markup`` it was found in."""
    blocks = F.regexp_extract_all("html", F.lit(_JSON_LD_PATTERN), 1)
    linked = F.transform(
        F.flatten(F.transform(blocks, _parse_json_ld_nodes)), _extract_json_ld_place
    )
    return (
        pages.filter(F.col("html").rlike(r"(?i)latitude|geo\.position|ICBM"))
        .withColumn("html", F.regexp_replace("html", _HTML_COMMENT_PATTERN, ""))
        .withColumn(
            "meta_tags",
            F.concat_ws("", F.regexp_extract_all("html", F.lit(_META_TAG_PATTERN), 0)),
        )
        .select(
            "page_id",
            "url",
            F.inline(F.concat(linked, F.array(_extract_meta_tag_place()))),
        )
        .filter("lon IS NOT NULL AND lat IS NOT NULL")
    )
