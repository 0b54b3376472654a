-- The relation $1, whose east and north are in the system epsg, with wgs_lon and wgs_lat.
WITH grids(code, a, n, lon0, k, east0, north0, shifted) AS (
    VALUES (2097, 6377397.155e0, 1 / (2 * 299.1528128e0 - 1), 127e0, 1e0, 2e5, 5e5, true),
           (5174, 6377397.155e0, 1 / (2 * 299.1528128e0 - 1), 127 + 10.405e0 / 3600, 1e0, 2e5, 5e5, true),
           (5179, 6378137e0, 1 / (2 * 298.257222101e0 - 1), 127.5e0, 0.9996e0, 1e6, 2e6, false),
           (5181, 6378137e0, 1 / (2 * 298.257222101e0 - 1), 127e0, 1e0, 2e5, 5e5, false)
), on_plane AS (
    SELECT given, grids.*, 4 * n / (1 + n) ^ 2 AS e2,
           k * a / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
           (east - east0) / radius AS eta,
           (north - north0) / radius + radians(38)
             - (3 * n / 2 - 9 * n ^ 3 / 16) * sin(radians(76))
             + (15 * n ^ 2 / 16 - 15 * n ^ 4 / 32) * sin(radians(152))
             - 35 * n ^ 3 / 48 * sin(radians(228)) + 315 * n ^ 4 / 512 * sin(radians(304)) AS xi,
           n / 2 - 2 * n ^ 2 / 3 + 37 * n ^ 3 / 96 - n ^ 4 / 360 AS b1,
           n ^ 2 / 48 + n ^ 3 / 15 - 437 * n ^ 4 / 1440 AS b2,
           17 * n ^ 3 / 480 - 37 * n ^ 4 / 840 AS b3, 4397 * n ^ 4 / 161280 AS b4
    FROM $1 AS given LEFT JOIN grids ON epsg = code AND abs(east) <= 1e7 AND abs(north) <= 1e7
), on_sphere AS (
    SELECT *, xi - b1 * sin(2 * xi) * cosh(2 * eta) - b2 * sin(4 * xi) * cosh(4 * eta)
                 - b3 * sin(6 * xi) * cosh(6 * eta) - b4 * sin(8 * xi) * cosh(8 * eta) AS u,
              eta - b1 * cos(2 * xi) * sinh(2 * eta) - b2 * cos(4 * xi) * sinh(4 * eta)
                  - b3 * cos(6 * xi) * sinh(6 * eta) - b4 * cos(8 * xi) * sinh(8 * eta) AS v
    FROM on_plane
), conformal AS (
    SELECT *, asin(sin(u) / cosh(v)) AS chi, radians(lon0) + atan2(sinh(v), cos(u)) AS lam
    FROM on_sphere
), geodetic AS (
    SELECT *, chi + (2 * n - 2 * n ^ 2 / 3 - 2 * n ^ 3 + 116 * n ^ 4 / 45) * sin(2 * chi)
                  + (7 * n ^ 2 / 3 - 8 * n ^ 3 / 5 - 227 * n ^ 4 / 45) * sin(4 * chi)
                  + (56 * n ^ 3 / 15 - 136 * n ^ 4 / 35) * sin(6 * chi)
                  + 4279 * n ^ 4 / 630 * sin(8 * chi) AS phi
    FROM conformal
), earth_centred AS (
    SELECT *, (1 + 6.43e-6) * a / sqrt(1 - e2 * sin(phi) ^ 2) AS nu, nu * cos(phi) * cos(lam) AS gx,
           nu * cos(phi) * sin(lam) AS gy, nu * (1 - e2) * sin(phi) AS gz
    FROM geodetic
), on_wgs84 AS (
    SELECT *, -115.80 + gx + radians(1 / 3600) * (1.63 * gy - 2.31 * gz) AS wx,
              474.99 + gy + radians(1 / 3600) * (-1.63 * gx - 1.16 * gz) AS wy,
              674.11 + gz + radians(1 / 3600) * (2.31 * gx + 1.16 * gy) AS wz,
              1 - 1 / 298.257223563e0 AS ratio
    FROM earth_centred
), reduced AS (
    SELECT *, sqrt(wx * wx + wy * wy) AS p, atan2(wz, p * ratio) AS beta FROM on_wgs84
)
SELECT given.*,
       CASE WHEN given.epsg = 4326 THEN given.east
            WHEN shifted THEN degrees(atan2(wy, wx)) ELSE degrees(lam) END AS wgs_lon,
       CASE WHEN given.epsg = 4326 THEN given.north
            WHEN shifted THEN degrees(atan2(wz + 6378137 * (1 / ratio - ratio) * sin(beta) ^ 3,
                                            p - 6378137 * (1 - ratio ^ 2) * cos(beta) ^ 3))
            ELSE degrees(phi) END AS wgs_lat
FROM reduced
