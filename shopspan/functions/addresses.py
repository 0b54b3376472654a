"""Normalize road addresses and split them into road name and building number."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopspan.execution import register_pickle_by_value
from shopspan.functions.text import as_column

register_pickle_by_value(__name__)


def _normalize_nfc(texts: pa.Array) -> pa.Array:
    return pa.array(
        [t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], texts.type
    )


def normalize_address(address: Column | str) -> Column:
    """Truncate an address at its first comma, trim and collapse spaces, and normalize to NFC.

    Spark SQL has no Unicode normalization, so this uses an Arrow UDF. Apply it to distinct values.
    """
    base_address = F.regexp_replace(
        F.trim(F.substring_index(address, ",", 1)), " {2,}", " "
    )
    return F.arrow_udf(_normalize_nfc, "string")(F.make_valid_utf8(base_address))


def split_address(address: Column | str) -> dict[str, Column]:
    """Split a normalized address into ``road`` (possibly empty) and ``number`` (the last token)."""
    address = as_column(address)
    number = F.substring_index(address, " ", -1)
    return {
        "road": F.left(address, F.length(address) - F.length(number) - 1),
        "number": number,
    }
