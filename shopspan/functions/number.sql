-- Numeric text as a finite double, else null.
CASE WHEN regexp_full_match($1, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND isfinite(TRY_CAST(trim($1, ' ') AS DOUBLE))
     THEN TRY_CAST(trim($1, ' ') AS DOUBLE) END
