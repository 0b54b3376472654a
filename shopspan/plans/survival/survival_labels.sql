SELECT id, duration_days, duration, event, duration AS y_lower,
       if(event = 1, duration, 'infinity'::DOUBLE) AS y_upper
FROM @labelled_stores
