-- The closed flag from the two status columns of a ledger row.
CASE WHEN regexp_matches(coalesce(nullif(trdstatenm, ''), dtlstatenm, ''), '영업|정상')
     THEN 0 ELSE 1 END
