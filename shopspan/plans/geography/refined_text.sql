regexp_replace(trim(split_part(nfc_normalize($1), ',', 1), ' '), ' +', ' ', 'g')
