-- Date text in either spelling as a date, else null.
CASE WHEN regexp_full_match($1, ' *([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}) *')
      AND left(trim($1, ' '), 4) BETWEEN '1678' AND '2261'
     THEN try_strptime(replace(trim($1, ' '), '-', ''), '%Y%m%d')::DATE END
