WITH known(file_name, series, value_name, other_name) AS (
    VALUES ('real_estate_price_index.csv', 'real_estate', 'price_index', 'price_index'),
           ('interest_rate_yearly.csv', 'interest_rate', 'interest_rate', 'interest_rate'),
           ('cpi_yearly.csv', 'cpi', 'cpi', 'cpi'),
           ('min_wage.csv', 'min_wage', 'min_wage_hourly', 'min_wage')
), split AS (
    SELECT *, string_split_regex(ltrim(csv_text, chr(65279)), '\r?\n') AS all_lines
    FROM macro_files JOIN known USING (file_name)
), lines AS (
    SELECT *, generate_subscripts(all_lines, 1)::INT AS line_no, unnest(all_lines) AS line FROM split
), tokenised AS (
    SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
), headed AS (
    SELECT *, first(fields) OVER (PARTITION BY series ORDER BY line_no) AS header FROM tokenised
), picked AS (
    SELECT *, fields[list_position(header, 'year')] AS year_text,
           coalesce(list_position(header, value_name), list_position(header, other_name)) AS value_at
    FROM headed
)
SELECT series, line_no, TRY_CAST(year_text AS INT) AS year,
       nullif(fields[list_position(header, 'region_1')], '') AS region_1,
       nullif(fields[list_position(header, 'region_2')], '') AS region_2,
       @number(fields[value_at]) AS reading
FROM picked WHERE line_no > 1 AND value_at IS NOT NULL AND regexp_full_match(year_text, '[0-9]{4}')
