-- The relation $1 with EPSG:5179 x and y for its wgs_lon and wgs_lat, null unless placed.
WITH angles AS (
    SELECT given, 1 / (2 * 298.257222101e0 - 1) AS n, 2 * sqrt(n) / (1 + n) AS e,
           wgs_lon BETWEEN 122 AND 135 AND wgs_lat BETWEEN 28 AND 41 AS is_placed,
           CASE WHEN is_placed THEN sin(radians(wgs_lat)) END AS sine,
           CASE WHEN is_placed THEN radians(wgs_lon - 127.5) END AS lam
    FROM $1 AS given
), tangents AS (
    SELECT *, sinh(atanh(sine) - e * atanh(e * sine)) AS tau FROM angles
), spherical AS (
    SELECT *, atan2(tau, cos(lam)) AS xi, atanh(sin(lam) / sqrt(1 + tau * tau)) AS eta,
           0.9996e0 * 6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
           n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180 AS a1,
           13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440 AS a2,
           61 * n ^ 3 / 240 - 103 * n ^ 4 / 140 AS a3, 49561 * n ^ 4 / 161280 AS a4,
           radians(38) - (3 * n / 2 - 9 * n ^ 3 / 16) * sin(radians(76))
             + (15 * n ^ 2 / 16 - 15 * n ^ 4 / 32) * sin(radians(152))
             - 35 * n ^ 3 / 48 * sin(radians(228)) + 315 * n ^ 4 / 512 * sin(radians(304)) AS xi0
    FROM tangents
)
SELECT given.*,
       1e6 + radius * (eta + a1 * cos(2 * xi) * sinh(2 * eta) + a2 * cos(4 * xi) * sinh(4 * eta)
                     + a3 * cos(6 * xi) * sinh(6 * eta) + a4 * cos(8 * xi) * sinh(8 * eta)) AS x,
       2e6 + radius * (xi - xi0 + a1 * sin(2 * xi) * cosh(2 * eta) + a2 * sin(4 * xi) * cosh(4 * eta)
                     + a3 * sin(6 * xi) * cosh(6 * eta) + a4 * sin(8 * xi) * cosh(8 * eta)) AS y
FROM spherical
