-- Every landed page with its outcome, its stated total and its records.
WITH parsed AS (
    SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END,
                           '$."' || if(service = 'portal', 'body', service) || '"') AS body
    FROM api_pages
), opened AS (
    SELECT *, json_extract(body, if(service = 'portal', '$.items', '$.row')) AS listing,
           json_extract_string(body, if(service = 'portal', '$.totalCount', '$.list_total_count')) AS total
    FROM parsed
)
SELECT *, json_extract(listing, '$[*]') AS records,
       CASE WHEN payload IS NULL THEN 'no_answer'
            WHEN NOT json_valid(payload) THEN 'not_json'
            WHEN json_type(listing) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(listing, '$[*]'))
            THEN 'sound' ELSE 'no_records' END AS outcome
FROM opened
