"""Coordinate transformations in native Spark SQL, so that they benefit from code generation.

Transverse Mercator uses the fourth-order Krueger series (Karney 2011, "Transverse Mercator with an
accuracy of a few nanometers"), accurate to micrometres in the supported area. Hyperbolic functions
are slow on the JVM, so the series derive them from a single exponential.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspan.operators import crs
from shopspan.operators.crs import Ellipsoid, TransverseMercator

# Krueger series. Row j holds the coefficients of n, n^2, n^3 and n^4 for the j-th harmonic.
_SPHERE_TO_GRID = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_GRID_TO_SPHERE = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)

# The series are periodic, so invalid coordinates beyond this could wrap around to a valid location.
_MAX_METRES = 10_000_000.0

# SQL expressions by alias. Each may reference the aliases defined before it.
Formulas = dict[str, str]
# A point's coordinate column names, in (east, north) order.
Axes = tuple[str, str]
_LON_LAT_COLUMNS = ("lon", "lat")


def _sql_double(value: float) -> str:
    return f"({float(value)!r}D)"


def _sql_cube(value: str) -> str:
    return f"({value} * {value} * {value})"


def _harmonics(coefficients: tuple, ellipsoid: Ellipsoid) -> list[tuple[int, float]]:
    """Return the (angle multiple, amplitude) pair for each harmonic."""
    n = ellipsoid.third_flattening
    return [
        (2 * j, sum(factor * n**power for power, factor in enumerate(row, 1)))
        for j, row in enumerate(coefficients, 1)
    ]


def _sql_series(
    leading_term: str, coefficients: tuple, ellipsoid: Ellipsoid, template: str
) -> str:
    """Build the SQL sum of ``leading_term`` and one ``template`` term per harmonic.

    In ``template``, ``{k}`` is the angle multiple, and ``{sinh}`` and ``{cosh}`` are evaluated at
    k * _eta. The latter two require the column ``_exp``, which is exp(2 * _eta).
    """
    terms = [leading_term]
    for k, amplitude in _harmonics(coefficients, ellipsoid):
        power = " * ".join(["_exp"] * (k // 2))
        sinh, cosh = (f"0.5D * ({power} {sign} 1D / ({power}))" for sign in "-+")
        terms.append(
            f"{_sql_double(amplitude)} * {template.format(k=f'{k}D', sinh=sinh, cosh=cosh)}"
        )
    return f"({' + '.join(terms)})"


def _scaled_rectifying_radius(grid: TransverseMercator) -> float:
    """Return the grid metres per radian along the central meridian."""
    n = grid.ellipsoid.third_flattening
    return grid.scale * grid.ellipsoid.semi_major / (1 + n) * (1 + n**2 / 4 + n**4 / 64)


def _equator_northing(grid: TransverseMercator) -> float:
    e = grid.ellipsoid.eccentricity
    sin_lat = math.sin(math.radians(grid.origin_lat))
    conformal_lat = math.atan(
        math.sinh(math.atanh(sin_lat) - e * math.atanh(e * sin_lat))
    )
    harmonics = _harmonics(_SPHERE_TO_GRID, grid.ellipsoid)
    rectifying_lat = conformal_lat + sum(
        a * math.sin(k * conformal_lat) for k, a in harmonics
    )
    return grid.false_northing - _scaled_rectifying_radius(grid) * rectifying_lat


def _degrees_to_grid(grid: TransverseMercator) -> Formulas:
    ellipsoid = grid.ellipsoid
    radius = _sql_double(_scaled_rectifying_radius(grid))
    e = _sql_double(ellipsoid.eccentricity)
    east = _sql_series(
        "0.5D * ln(_exp)", _SPHERE_TO_GRID, ellipsoid, "cos({k} * _xi) * {sinh}"
    )
    north = _sql_series("_xi", _SPHERE_TO_GRID, ellipsoid, "sin({k} * _xi) * {cosh}")
    eccentricity_factor = f"pow((1D - {e} * _sin) / (1D + {e} * _sin), 0.5D * {e})"
    return {
        "_sin": "sin(radians(_north))",
        "_lam": f"radians(_east - {_sql_double(grid.origin_lon)})",
        # The exponential of the isometric latitude.
        "_q": f"sqrt((1D + _sin) / (1D - _sin)) * {eccentricity_factor}",
        "_xi": "atan2(_q - 1D / _q, 2D * cos(_lam))",
        "_exp": "(_q + 1D / _q + 2D * sin(_lam)) / (_q + 1D / _q - 2D * sin(_lam))",
        "east": f"{_sql_double(grid.false_easting)} + {radius} * {east}",
        "north": f"{_sql_double(_equator_northing(grid))} + {radius} * {north}",
    }


def _grid_to_degrees(grid: TransverseMercator) -> Formulas:
    ellipsoid = grid.ellipsoid
    radius = _sql_double(_scaled_rectifying_radius(grid))
    eta = f"(_east - {_sql_double(grid.false_easting)}) / {radius}"
    inverse_formulas = {
        "_xi": f"(_north - {_sql_double(_equator_northing(grid))}) / {radius}",
        "_exp": f"exp(2D * {eta})",
        "_xi0": _sql_series(
            "_xi", _GRID_TO_SPHERE, ellipsoid, "sin({k} * _xi) * {cosh}"
        ),
        "_sinh0": "sinh"
        + _sql_series(eta, _GRID_TO_SPHERE, ellipsoid, "cos({k} * _xi) * {sinh}"),
        "_chi": "asin(sin(_xi0) / sqrt(1D + _sinh0 * _sinh0))",
        "_lam": f"{_sql_double(math.radians(grid.origin_lon))} + atan2(_sinh0, cos(_xi0))",
        "_phi": _sql_series(
            "_chi", _CONFORMAL_TO_GEODETIC, ellipsoid, "sin({k} * _chi)"
        ),
    }
    if grid.datum_shift:
        return inverse_formulas | _shift_to_wgs84(grid)
    return inverse_formulas | {"east": "degrees(_lam)", "north": "degrees(_phi)"}


def _shift_to_wgs84(grid: TransverseMercator) -> Formulas:
    """Build the geocentric datum shift to WGS84, recovering latitude with Bowring's formula."""
    shift = grid.datum_shift
    source_e2 = grid.ellipsoid.eccentricity**2
    rx, ry, rz = (
        _sql_double(math.radians(angle / 3600)) for angle in shift.rotation_arcsec
    )
    tx, ty, tz = map(_sql_double, shift.translation_m)
    scaled_axis = _sql_double(grid.ellipsoid.semi_major * (1 + shift.scale_ppm * 1e-6))
    a, b = crs.WGS84.semi_major, crs.WGS84.semi_minor
    scaled_z = f"(_wz * {_sql_double(a / b)})"
    numerator = f"_wz + {_sql_double((a * a - b * b) / b)} * {_sql_cube(scaled_z)} / {_sql_cube('_reach')}"
    denominator = f"_from_axis - {_sql_double((a * a - b * b) / a)} * {_sql_cube('_from_axis')} / {_sql_cube('_reach')}"
    return {
        "_nu": f"{scaled_axis} / sqrt(1 - {_sql_double(source_e2)} * pow(sin(_phi), 2))",
        "_gx": "_nu * cos(_phi) * cos(_lam)",
        "_gy": "_nu * cos(_phi) * sin(_lam)",
        "_gz": f"_nu * {_sql_double(1 - source_e2)} * sin(_phi)",
        "_wx": f"{tx} + _gx - {rz} * _gy + {ry} * _gz",
        "_wy": f"{ty} + {rz} * _gx + _gy - {rx} * _gz",
        "_wz": f"{tz} - {ry} * _gx + {rx} * _gy + _gz",
        "_from_axis": "sqrt(_wx * _wx + _wy * _wy)",
        "_reach": f"sqrt(_wx * _wx + _wy * _wy + {scaled_z} * {scaled_z})",
        "east": "degrees(atan2(_wy, _wx))",
        "north": f"degrees(atan2({numerator}, {denominator}))",
    }


def _apply_formulas(
    df: DataFrame,
    input_cols: Axes,
    condition: str,
    formulas: Formulas,
    output_cols: Axes,
) -> DataFrame:
    """Evaluate ``formulas`` on ``input_cols`` for rows that satisfy the SQL ``condition``.

    The inputs are aliased as ``_east`` and ``_north``, and the last two formulas become
    ``output_cols`` via a one-row generator. The generator blocks predicate pushdown; without it,
    Catalyst would inline every formula into the next and produce an enormous expression.
    """
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in output_cols]
    input_exprs = (
        f"if({condition}, `{a}`, NULL) AS {b}"
        for a, b in zip(input_cols, ("_east", "_north"))
    )
    *intermediates, east_expr, north_expr = (
        f"{formula} AS {name}" for name, formula in formulas.items()
    )
    output_expr = f"inline_outer(array(struct({east_expr}, {north_expr}))) AS ({', '.join(output_cols)})"
    return (
        df.selectExpr(*passthrough_cols, *input_exprs)
        .selectExpr("*", *intermediates)
        .selectExpr(*passthrough_cols, output_expr)
    )


def _in_bounds_expr(lon: str, lat: str) -> str:
    (west, east), (south, north) = crs.SUPPORTED_LON_RANGE, crs.SUPPORTED_LAT_RANGE
    return f"{lon} >= {west}D AND {lon} <= {east}D AND {lat} >= {south}D AND {lat} <= {north}D"


def _valid_metres_expr(east: str, north: str) -> str:
    return f"abs({east}) <= {_MAX_METRES}D AND abs({north}) <= {_MAX_METRES}D"


def is_in_bounds(lon: str, lat: str) -> Column:
    """Check that WGS84 coordinates are in the supported area; null, zero and swapped ones fail."""
    return F.expr(_in_bounds_expr(lon, lat))


def with_xy(df: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add ``x`` and ``y`` in EPSG:5179 metres from WGS84; null if missing or out of bounds."""
    formulas = _degrees_to_grid(crs.GRIDS[crs.UNIFIED])
    return _apply_formulas(
        df, (lon, lat), _in_bounds_expr(lon, lat), formulas, ("x", "y")
    )


def project_valid_points(
    df: DataFrame, lon: str = "lon", lat: str = "lat"
) -> DataFrame:
    """Keep in-bounds rows and replace ``lon`` and ``lat`` with ``x`` and ``y``.

    The filter is pushed down to the scan.
    """
    return with_xy(df.filter(_in_bounds_expr(lon, lat)), lon, lat).drop(lon, lat)


def with_lon_lat(
    df: DataFrame,
    east: str,
    north: str,
    epsg: int,
    output_cols: Axes = _LON_LAT_COLUMNS,
) -> DataFrame:
    """Add WGS84 longitude and latitude from projected coordinates in one of ``crs.GRIDS``."""
    formulas = _grid_to_degrees(crs.GRIDS[epsg])
    return _apply_formulas(
        df, (east, north), _valid_metres_expr(east, north), formulas, output_cols
    )


def infer_epsg(north: str) -> Column:
    """Infer the EPSG code, which the ledger omits, from magnitude: no latitude reaches 1,000."""
    return F.expr(f"if(abs({north}) < 1000, {crs.DEGREES}, {crs.CENTRAL_BELT})")


def reproject_to_wgs84(
    df: DataFrame, epsg: Column, grids: tuple[int, ...] = (crs.CENTRAL_BELT,)
) -> DataFrame:
    """Reproject ``lon`` and ``lat`` from each row's ``epsg`` to WGS84 degrees.

    Both become null if the point is missing or out of bounds, or if ``epsg`` is neither WGS84 nor
    in ``grids``.
    """
    converted = df.withColumn("_epsg", epsg)
    coord_pairs = [
        tuple(f"if(_epsg = {crs.DEGREES}, {axis}, NULL)" for axis in _LON_LAT_COLUMNS)
    ]
    for code in grids:
        coord_pairs.append((f"_lon_{code}", f"_lat_{code}"))
        in_grid = f"_epsg = {code} AND {_valid_metres_expr(*_LON_LAT_COLUMNS)}"
        formulas = _grid_to_degrees(crs.GRIDS[code])
        converted = _apply_formulas(
            converted, _LON_LAT_COLUMNS, in_grid, formulas, coord_pairs[-1]
        )
    lon, lat = (
        f"coalesce({', '.join(candidates)})" for candidates in zip(*coord_pairs)
    )
    wgs84_exprs = {
        axis: f"if({_in_bounds_expr(lon, lat)}, {value}, NULL) AS {axis}"
        for axis, value in zip(_LON_LAT_COLUMNS, (lon, lat))
    }
    return converted.selectExpr(
        *(wgs84_exprs.get(name, f"`{name}`") for name in df.columns)
    )
