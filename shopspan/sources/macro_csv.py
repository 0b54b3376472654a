"""Parsing of yearly economic series, delivered as whole CSV files with columns in any order."""

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.functions.text import empty_to_null, parse_number

# File name -> (series name, accepted value column names in order of preference).
SERIES_FILES = {
    "real_estate_price_index.csv": ("real_estate", ("price_index",)),
    "interest_rate_yearly.csv": ("interest_rate", ("interest_rate",)),
    "cpi_yearly.csv": ("cpi", ("cpi",)),
    "min_wage.csv": ("min_wage", ("min_wage_hourly", "min_wage")),
}
_COLUMNS = ("year", "region_1", "region_2", "reading")


@dataclass(frozen=True)
class MacroParseResult:
    """Parsed data lines from the known files, and header errors for the rejected ones."""

    lines: DataFrame
    header_problems: dict[str, str]

    @property
    def readings(self) -> DataFrame:
        return self.lines.filter(F.col("year").isNotNull()).drop("line")

    @property
    def left_out(self) -> DataFrame:
        """Lines without a four-digit year, such as totals, notes and blank lines."""
        return self.lines.filter(F.col("year").isNull()).select(
            "series", "line_no", "line"
        )


def read_macro_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of CSV files into the ``macro_files`` schema."""
    raw_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
    return raw_df.select("_metadata.file_name", F.col("value").alias("csv_text"))


def _read_headers(macro_files: DataFrame) -> dict[str, list[str]]:
    """Return each known file's header. Collects at most one short row per SERIES_FILES entry."""
    known_files = macro_files.filter(F.col("file_name").isin(*SERIES_FILES))
    header_lines = known_files.select(
        "file_name", F.substring_index("csv_text", "\n", 1)
    ).collect()
    return {
        name: next(csv.reader([line.removeprefix("\ufeff").removesuffix("\r")]))
        for name, line in header_lines
    }


def _get_column_positions(
    header: list[str], value_names: tuple[str, ...]
) -> dict[str, int]:
    """Map each of ``_COLUMNS`` to its index in the header, omitting missing columns."""
    value_name = next((name for name in value_names if name in header), None)
    source_names = {
        column: value_name if column == "reading" else column for column in _COLUMNS
    }
    return {
        column: header.index(name)
        for column, name in source_names.items()
        if name in header
    }


def _lookup_by_file(values: dict[str, Column]) -> Column:
    cases = (
        F.when(F.col("file_name") == name, value) for name, value in values.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("string"))


def _parse_data_lines(
    macro_files: DataFrame, layouts: dict[str, dict[str, int]]
) -> DataFrame:
    """Parse data lines of the files in ``layouts``, which maps file names to column positions."""

    def get_field(column: str) -> Column:
        index_by_file = {
            name: layout[column] for name, layout in layouts.items() if column in layout
        }
        return _lookup_by_file(
            {name: F.col(f"fields.at_{i}") for name, i in index_by_file.items()}
        )

    max_index = max(
        (i for layout in layouts.values() for i in layout.values()), default=0
    )
    schema = ", ".join(f"at_{i} string" for i in range(max_index + 1))
    all_lines = F.split(F.regexp_replace("csv_text", r"\r?\n\z", ""), r"\r?\n")
    return (
        macro_files.filter(F.col("file_name").isin(list(layouts)))
        .select("file_name", F.posexplode(all_lines).alias("position", "line"))
        .filter("position > 0")
        .withColumn("fields", F.from_csv("line", schema, {"escape": '"'}))
        .select(
            _lookup_by_file(
                {name: F.lit(SERIES_FILES[name][0]) for name in layouts}
            ).alias("series"),
            (F.col("position") + 1).alias("line_no"),
            F.regexp_substr(get_field("year"), F.lit(r"^[0-9]{4}\z"))
            .cast("int")
            .alias("year"),
            empty_to_null(get_field("region_1")).alias("region_1"),
            empty_to_null(get_field("region_2")).alias("region_2"),
            parse_number(get_field("reading")).alias("reading"),
            "line",
        )
    )


def parse_macro_files(macro_files: DataFrame) -> MacroParseResult:
    """Validate each file's header, then parse its lines into typed columns resolved by name."""
    layouts, header_errors = {}, {}
    for name, header in _read_headers(macro_files).items():
        _, value_names = SERIES_FILES[name]
        positions = _get_column_positions(header, value_names)
        if "year" in positions and "reading" in positions:
            layouts[name] = positions
        else:
            header_errors[name] = (
                f"needs year and {' or '.join(value_names)}, has {header}"
            )
    return MacroParseResult(_parse_data_lines(macro_files, layouts), header_errors)
