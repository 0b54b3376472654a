SELECT page_id, record_no, record ->> 'MGTNO' AS mgtno, record ->> 'BPLCNM' AS bplcnm,
       record ->> 'UPTAENM' AS uptaenm, record ->> 'TRDSTATENM' AS trdstatenm,
       record ->> 'DTLSTATENM' AS dtlstatenm, record ->> 'APVPERMYMD' AS apvpermymd,
       record ->> 'DCBYMD' AS dcbymd, record ->> 'X' AS x, record ->> 'Y' AS y
FROM @page_records('LOCALDATA_072405')
