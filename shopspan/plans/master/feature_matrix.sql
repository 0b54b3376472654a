SELECT origin, row_no, bas_id,
       coalesce(COLUMNS(* EXCLUDE (origin, row_no, bas_id, store_id, store_name, is_closed,
                                   survival_months))::DOUBLE, 0),
       is_closed AS label_closed, trunc(survival_months)::INT AS label_months
FROM @master_with_macro
