-- The top-level member "line" of the column metadata, if it is a string.
CASE WHEN json_valid(metadata) THEN
    CASE WHEN json_type(metadata, '$.line') = 'VARCHAR' THEN json_extract_string(metadata, '$.line') END
END
