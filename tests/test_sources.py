"""Tests for exports, keyed tables, CSV time series and web page extraction."""

import json
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from shopspan.execution import ROWS_PER_TASK
from shopspan.plans.economy import macro
from shopspan.plans.economy.trade_areas import quarter_sales, read_quarter_sales
from shopspan.plans.geography.geocoding import get_best_geocodes
from shopspan.plans.places.web import extract_poi, poi_web_extraction
from shopspan.sources.exports import export_csv, export_parquet, read_parquet
from shopspan.sources.geocoder import parse_geocoder_responses
from shopspan.sources.geojson import read_geojson_districts
from shopspan.sources.keyed_table import KeyedTable
from shopspan.sources.macro_csv import parse_macro_files, read_macro_folder
from shopspan.sources.tables import SCHEMAS, create_small_df
from shopspan.sources.web_places import POI_TYPES
from tests.support import (
    assert_same_rows,
    append_rows,
    link_tables,
    physical_plan,
    report,
    run_sql,
)


def test_csv_export_round_trips_in_spark_and_pyarrow(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "별관",
        "🍜",
        "null",
    ]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2000)),
        "x" * 100_000,
    ]
    rows = [(text, rng.random(), rng.choice(texts)) for text in texts] + [
        (None, None, None)
    ]
    schema = "name string, amount double, note string"
    export_csv(
        create_small_df(spark, [("earlier", 1.0, "export")], schema), f"{tmp_path}/csv"
    )
    assert_same_rows(
        export_csv(create_small_df(spark, rows, schema), f"{tmp_path}/csv"), rows
    )

    parse_options = pyarrow.csv.ParseOptions(newlines_in_values=True)
    convert_options = pyarrow.csv.ConvertOptions(
        null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False
    )
    parts = [
        pyarrow.csv.read_csv(path, None, parse_options, convert_options)
        for path in tmp_path.glob("csv/v000002/*.csv")
    ]
    assert_same_rows(pa.concat_tables(parts), rows)


def test_failed_export_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    export_parquet(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="disk lost"):
        export_parquet(
            spark.range(1).selectExpr("int(raise_error('disk lost')) AS id"),
            str(tmp_path),
        )
    assert read_parquet(spark, str(tmp_path)).count() == 3
    export_parquet(spark.range(5), str(tmp_path))
    assert read_parquet(spark, str(tmp_path)).count() == 5
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_read_quarter_sales_prunes_partitions(spark, tiny_dir, tmp_path):
    published_df = quarter_sales(spark, tiny_dir, str(tmp_path))
    path = f"{tmp_path}/quarter_sales"
    quarter_df = read_quarter_sales(spark, path, "20241")
    assert "PartitionFilters: [isnotnull(year_quarter" in physical_plan(quarter_df)
    assert (
        quarter_df.count() == published_df.filter("year_quarter = '20241'").count() > 0
    )
    assert read_quarter_sales(spark, path, "19991").isEmpty()


def test_malformed_quarter_codes_round_trip(spark, tmp_path):
    codes = ["20241", "9" * 300, "a/b=c", " 20241", "__HIVE_DEFAULT_PARTITION__"]
    sales = [{"stdr_yyqu_cd": code, "svc_induty_cd": "CS100001"} for code in codes]
    published_df = quarter_sales(
        spark, append_rows(tmp_path / "data", "area_sales", sales), str(tmp_path)
    )
    assert_same_rows(published_df, [(code, None, None, True) for code in codes])
    long_code_df = read_quarter_sales(spark, f"{tmp_path}/quarter_sales", codes[1])
    assert_same_rows(long_code_df.select("year_quarter"), [(codes[1],)])


class TestKeyedTable:
    SCHEMA = "key int, version int, value string"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], ["version"], compact_after=3
        )

    def _upsert(self, table, batch_id, *rows):
        table.upsert(create_small_df(table.spark, list(rows), self.SCHEMA), batch_id)

    def test_keeps_highest_version_regardless_of_arrival_order(self, table):
        assert table.is_empty() and table.read().isEmpty()
        self._upsert(table, 0, (1, 5, "new"), (2, 1, "old"))
        self._upsert(table, 1, (1, 4, "late"), (2, 2, "new"))
        assert_same_rows(table.read(), [(1, 5, "new"), (2, 2, "new")])
        assert_same_rows(table.read(before=1), [(1, 5, "new"), (2, 1, "old")])
        keys_df = create_small_df(table.spark, [(2,)], "key int")
        assert_same_rows(table.read(among=keys_df), [(2, 2, "new")])

    def test_ignores_uncommitted_and_replayed_batches(self, table):
        uncommitted_df = create_small_df(table.spark, [(9, 9, "torn")], self.SCHEMA)
        uncommitted_df.write.parquet(f"{table.path}/batch=0/changes/v000001")
        assert table.read().isEmpty()
        self._upsert(table, 0, (1, 1, "whole"))
        self._upsert(table, 0, (1, 2, "replayed"))
        assert_same_rows(table.read(), [(1, 1, "whole")])

    def test_compaction_preserves_rows_and_limits_directories_scanned(self, table):
        for batch_id in range(5):
            self._upsert(
                table,
                batch_id,
                (batch_id + 1, 0, "own"),
                (0, -batch_id, f"from {batch_id}"),
            )
        assert_same_rows(
            table.read(), [(0, 0, "from 0"), *((key, 0, "own") for key in range(1, 6))]
        )
        scanned_dirs = {
            "/".join(path.split("/")[-4:-2]) for path in table.read().inputFiles()
        }
        assert scanned_dirs == {"batch=3/merged", "batch=3/changes", "batch=4/changes"}

    def test_small_upserts_into_large_table_have_bounded_io(self, spark, tmp_path):
        spark = spark.newSession()
        spark.conf.set(ROWS_PER_TASK, 500)
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["key"], ["version"])
        table.upsert(
            spark.range(60_000).selectExpr("int(id) AS key", "0 AS version"), 0
        )
        self._upsert(table, 1)

        def count_parquet_rows(paths):
            return sum(
                pq.read_metadata(str(path).removeprefix("file:")).num_rows
                for path in paths
            )

        rng, versions = random.Random(0), {}
        for batch_id in range(2, 42):
            keys = [7, *rng.sample(range(8, 60_000), 2)]
            stored_df = table.read(
                among=create_small_df(spark, [(key,) for key in keys], "key long")
            )
            assert_same_rows(
                stored_df, [(key, versions.get(key, 0), None) for key in keys]
            )
            assert (
                count_parquet_rows(stored_df.inputFiles()) < 2_000
                and len(stored_df.inputFiles()) < 40
            )
            self._upsert(table, batch_id, *((key, batch_id, None) for key in keys))
            assert (
                count_parquet_rows(tmp_path.glob(f"batch={batch_id}/**/*.parquet"))
                < 100
            )
            versions |= dict.fromkeys(keys, batch_id)
        reloaded_df = KeyedTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], ["version"]
        ).read()
        assert reloaded_df.count() == 60_000
        assert_same_rows(
            reloaded_df.filter("version > 0").drop("value"), versions.items()
        )


MACRO_FILES = {
    "interest_rate_yearly.csv": (
        "\ufeffinterest_rate,year\r\n"
        "3,2003\r\n\r\n1,2000\r\n2,2001\r\n-,2004\r\n9,total\r\n5,2003\r\n"
    ),
    "min_wage.csv": "note,year,min_wage\n,2000,100\n,2001,\n,2003,150\n,2003,0\n,2004,10",
    "cpi_yearly.csv": "year,prices\n2000,1\n",
    "real_estate_price_index.csv": (
        "region_1,region_2,year,price_index\n"
        '"A, ""B""",소계,2003,10\n C ,소계,2003,20\n,x,2003,99\n'
    ),
    "unknown.csv": "year,cpi\n2000,1\n",
}


def test_macro_load_validates_headers_and_reports_rejected_lines(spark, tmp_path):
    files = [
        {"file_name": name, "csv_text": text} for name, text in MACRO_FILES.items()
    ]
    readings_df = macro.macro_csv_load(
        spark, append_rows(tmp_path / "data", "macro_files", files), str(tmp_path)
    )
    assert_same_rows(
        readings_df.filter("series = 'real_estate'").drop("series"),
        [
            (2, 2003, 'A, "B"', "소계", 10.0),
            (3, 2003, " C ", "소계", 20.0),
            (4, 2003, None, "x", 99.0),
        ],
    )
    assert readings_df.filter("series = 'cpi'").isEmpty()
    assert list(report(tmp_path, "unusable_headers")) == ["cpi_yearly.csv"]
    assert report(tmp_path, "left_out_lines") == {"interest_rate": 2}


def test_yearly_features_handle_missing_and_duplicate_years(spark, tmp_path):
    for name, text in MACRO_FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    features_df = macro.build_yearly_features(
        parse_macro_files(read_macro_folder(spark, str(tmp_path))).readings
    )
    assert_same_rows(
        features_df.select(
            "year",
            "real_estate_index",
            "ir_delta",
            "ir_3y_avg_diff",
            "cpi",
            "wage_growth_rate",
        ),
        [
            (2000, None, 0.0, 0.0, None, 0.0),
            (2001, None, 1.0, 0.0, None, 0.0),
            *(
                (2003, 15.0, *rate_features, None, wage_growth)
                for rate_features in [(1.0, 1.0), (2.0, 5 / 3)]
                for wage_growth in (50.0, -100.0)
            ),
            (2004, None, 0.0, 0.0, None, 0.0),
        ],
    )


def test_yearly_features_are_empty_without_macro_files(spark):
    parsed = parse_macro_files(create_small_df(spark, [], SCHEMAS["macro_files"]))
    assert macro.build_yearly_features(parsed.readings).isEmpty()


def test_reads_districts_from_geojson_lines(spark, tmp_path):
    exterior, hole, island = (
        [[x, 37], [x + 0.1, 37, 5], [x, 37.1]] for x in (127, 127.01, 128)
    )
    geometries = {
        "00101": {"type": "Polygon", "coordinates": [exterior, hole]},
        "00102": {"type": "MultiPolygon", "coordinates": [[exterior, hole], [island]]},
        "00103": {"type": "Point", "coordinates": [127, 37]},
        "00104": None,
    }
    features = (
        json.dumps(
            {"type": "Feature", "properties": {"BAS_ID": bas_id}, "geometry": geometry}
        )
        for bas_id, geometry in geometries.items()
    )
    (tmp_path / "layer.geojsonl").write_text("\n".join(features))
    districts_df = read_geojson_districts(spark, str(tmp_path))
    rings = [
        [{"x": x, "y": y} for x, y, *_ in ring] for ring in (exterior, hole, island)
    ]
    assert (
        districts_df.dtypes == create_small_df(spark, [], SCHEMAS["districts"]).dtypes
    )
    assert_same_rows(
        districts_df, zip(geometries, [4326] * 4, [rings[:2], rings, None, None])
    )


def test_only_complete_successful_geocoder_responses_yield_coordinates(spark):
    # All responses are synthetic, including the truncated one.
    ok_payload = json.dumps(
        {"response": {"status": "OK", "result": {"point": {"x": "127", "y": 37.5}}}}
    )
    payloads = {
        "found": ok_payload,
        "unknown": json.dumps({"response": {"status": "NOT_FOUND"}}),
        "cut": ok_payload[:-1],
        "unanswered": None,
    }
    rows = [
        (*response, datetime(2026, 4, 1, tzinfo=UTC)) for response in payloads.items()
    ]
    geocodes_df = parse_geocoder_responses(
        create_small_df(
            spark, rows, "address string, payload string, fetched_at timestamp"
        )
    )
    assert geocodes_df.dtypes == create_small_df(spark, [], SCHEMAS["geocodes"]).dtypes
    expected_statuses = zip(payloads, ["OK", "NOT_FOUND", None, None])
    assert_same_rows(geocodes_df.select("address", "status"), expected_statuses)
    assert_same_rows(get_best_geocodes(geocodes_df), [("found", 37.5, 127.0)])


def test_web_extraction_requires_only_pages_table(spark, tiny_dir, tmp_path):
    poi = poi_web_extraction(spark, link_tables(tiny_dir, tmp_path, "pages")).toArrow()
    assert poi.column_names == create_small_df(spark, [], SCHEMAS["poi"]).columns


def test_poi_round_trips_through_json_ld_pages(spark, data_dir, tmp_path):
    # The markup is synthetic.
    def make_page(page_id, row):
        schema_type = next(
            (
                name
                for name, poi_type in POI_TYPES.items()
                if poi_type == row["poi_type"]
            ),
            "Place",
        )
        geo = {"latitude": row["lat"], "longitude": row["lon"]}
        json_ld = json.dumps(
            {"@type": schema_type, "name": row["poi_name"], "geo": geo}
        )
        return {
            "page_id": page_id,
            "html": f'<script type="application/ld+json">{json_ld}</script>',
        }

    pages = [
        make_page(*pair)
        for pair in enumerate(run_sql(data_dir, "FROM poi").to_pylist())
    ]
    expected_sql = f"""
        SELECT min(poi_type) FILTER (poi_type IN {tuple(POI_TYPES.values())}),
               trim(regexp_replace(poi_name, '\\s+', ' ', 'g')) AS name,
               round(lon::DECIMAL(18, 9), 5)::DOUBLE, round(lat::DECIMAL(18, 9), 5)::DOUBLE
        FROM @placed(poi) WHERE name <> '' GROUP BY ALL"""
    poi_df = poi_web_extraction(spark, append_rows(tmp_path, "pages", pages))
    assert_same_rows(poi_df.drop("id", "metadata"), run_sql(data_dir, expected_sql))


def test_extracts_poi_from_json_ld_and_meta_tags(spark):
    # The pages and places are synthetic.
    def make_script_tag(data):
        return f'<SCRIPT type="application/ld+json">{json.dumps(data)}</script>'

    def make_place(schema_type, name, lat=37.5):
        return {
            "@type": schema_type,
            "name": name,
            "geo": {"latitude": lat, "longitude": "127.0"},
        }

    html_docs = [
        make_script_tag(make_place("SubwayStation", "가람역")),
        make_script_tag(
            {
                "@graph": [
                    make_place("Place", "가람역"),
                    make_place(
                        ["Store", "https://schema.org/GroceryStore"], "A &amp; B"
                    ),
                ]
            }
        ),
        make_script_tag(
            [
                make_place("Park", "abroad", lat=52.5),
                {"@type": "Article", "name": "no position"},
                5,
            ]
        ),
        f"<!-- {make_script_tag(make_place('Park', 'commented out'))} -->",
        make_script_tag(make_place("Park", "cut off"))[:-15],
        "<title> Corner\n cafe </title><meta content='37.6; 127.1' name='geo.position'>",
        '<meta property="og:title" content="Kim\'s">'
        '<meta property="place:location:latitude" content="37.7">'
        '<meta property="place:location:longitude" content="127.2">',
        "<p>Some latitude is given.</p>",
        None,
    ]
    pages = [(i, f"https://example.com/{i}", html) for i, html in enumerate(html_docs)]
    poi_df = extract_poi(create_small_df(spark, pages, SCHEMAS["pages"]))
    assert poi_df.dtypes == create_small_df(spark, [], SCHEMAS["poi"]).dtypes
    assert_same_rows(
        poi_df.drop("id", "metadata"),
        [
            ("subway", "가람역", 127.0, 37.5),
            ("mart", "A & B", 127.0, 37.5),
            (None, "Corner cafe", 127.1, 37.6),
            (None, "Kim's", 127.2, 37.7),
        ],
    )
    assert json.loads(poi_df.filter("poi_type = 'subway'").first().metadata) == {
        "url": pages[0][1],
        "mentions": 2,
    }
