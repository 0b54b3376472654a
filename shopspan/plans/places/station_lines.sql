WITH pieces AS (
    SELECT DISTINCT id, trim(unnest(string_split(@listed_lines, ',')), ' ') AS line, poi_name
    FROM poi WHERE poi_type = 'subway'
)
SELECT *, (count(*) OVER (PARTITION BY id))::INT AS line_count FROM pieces WHERE line <> ''
