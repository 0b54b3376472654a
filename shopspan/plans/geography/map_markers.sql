SELECT level, floor((s.lon - 122) * 2 ^ (level - 4))::BIGINT AS lon_square,
       floor((s.lat - 28) * 2 ^ (level - 4))::BIGINT AS lat_square,
       min(id) AS id, count(*) AS store_count, count(*) FILTER (is_closed) AS closed_count,
       avg(s.lon) AS lon, avg(s.lat) AS lat
FROM (SELECT *, unnest([4, 6, 8, 10, 12, 14]) AS level FROM stores
      WHERE lon BETWEEN 122 AND 135 AND lat BETWEEN 28 AND 41) s
GROUP BY ALL
