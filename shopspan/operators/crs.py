"""Korean coordinate reference systems used in the source data, with their EPSG parameters."""

import math
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Ellipsoid:
    semi_major: float
    inverse_flattening: float

    @property
    def semi_minor(self) -> float:
        return self.semi_major * (1 - 1 / self.inverse_flattening)

    @property
    def eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    @property
    def third_flattening(self) -> float:
        return 1 / (2 * self.inverse_flattening - 1)


@dataclass(frozen=True)
class DatumShift:
    """A seven-parameter Helmert transformation to WGS84 in the position-vector convention."""

    translation_m: tuple[float, float, float]
    rotation_arcsec: tuple[float, float, float]
    scale_ppm: float


@dataclass(frozen=True)
class TransverseMercator:
    ellipsoid: Ellipsoid
    origin_lon: float
    origin_lat: float
    scale: float
    false_easting: float
    false_northing: float
    datum_shift: DatumShift | None = None


WGS84 = Ellipsoid(6378137.0, 298.257223563)
GRS80 = Ellipsoid(6378137.0, 298.257222101)
BESSEL = Ellipsoid(6377397.155, 299.1528128)
KOREAN_1985 = DatumShift((-115.80, 474.99, 674.11), (1.16, -2.31, -1.63), 6.43)

# EPSG codes for WGS84 (degrees), the permit ledger (metres) and all geometry operations (metres).
DEGREES, CENTRAL_BELT, UNIFIED = 4326, 2097, 5179

_CENTRAL_BELT_GRID = TransverseMercator(
    BESSEL, 127.0, 38.0, 1.0, 200_000.0, 500_000.0, KOREAN_1985
)
GRIDS = {
    CENTRAL_BELT: _CENTRAL_BELT_GRID,
    5174: replace(_CENTRAL_BELT_GRID, origin_lon=127 + 10.405 / 3600),
    UNIFIED: TransverseMercator(GRS80, 127.5, 38.0, 0.9996, 1_000_000.0, 2_000_000.0),
    5181: replace(_CENTRAL_BELT_GRID, ellipsoid=GRS80, datum_shift=None),
}

# Bounding box of the EPSG:5179 area of use. Points inside it are considered *placed*.
SUPPORTED_LON_RANGE = (122.0, 135.0)
SUPPORTED_LAT_RANGE = (28.0, 41.0)
