SELECT mgtno, ledger_no, bplcnm AS store_name, @date(apvpermymd) AS open_date,
       @date(dcbymd) AS close_date, @closed_flag AS is_closed,
       make_timestamp(epoch_us(updatedt)) AS updatedt
FROM permits WHERE mgtno <> ''
QUALIFY row_number() OVER (PARTITION BY mgtno ORDER BY updatedt DESC NULLS LAST, ledger_no DESC) = 1
