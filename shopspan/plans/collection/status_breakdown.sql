SELECT coalesce(nullif(trdstatenm, ''), dtlstatenm, '') AS status, @closed_flag AS is_closed,
       count(*) AS permit_rows, count(@date(dcbymd)) AS with_close_date
FROM permits GROUP BY ALL
