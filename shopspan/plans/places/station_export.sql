SELECT record ->> 'station_name' AS station_name, record ->> 'line_num' AS line_num,
       @number(record ->> 'lon') AS lon, @number(record ->> 'lat') AS lat
FROM @page_records('subway_station_info')
