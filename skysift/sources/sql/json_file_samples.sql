WITH payloads AS (
    SELECT text
    FROM (SELECT unnest(regexp_split_to_array(content, '\r?\n')) AS text FROM landing_json)
    WHERE trim(text, ' ') != ''
)
SELECT fields.* FROM {{decoded_payloads}}
