WITH texts AS (
    SELECT source, file_id, record_id, reported_at, len(fields) AS width, field_rules.*,
           coalesce(fields[field_no], '') AS text,
           lower(regexp_replace(
               text, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS token
    FROM (SELECT *, unnest(range(1, 27)) AS field_no FROM raw_records)
    JOIN field_rules USING (field_no)
), numbers AS (
    SELECT *,
           CASE WHEN kind = 'when_where' AND NOT regexp_matches(token, '(^|\D)_|_(\D|$)')
                THEN replace(token, '_', '') ELSE token END AS digits,
           regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?') AS is_number,
           CASE WHEN is_number THEN try_cast(digits AS DOUBLE) END AS parsed,
           coalesce(CASE WHEN data_type = 'int'
                         THEN trunc(parsed) BETWEEN -2147483648 AND 2147483647
                         ELSE isfinite(parsed) END, false) AS fits
    FROM texts
)
SELECT *,
       CASE WHEN kind = 'label' AND length(token) > 250 THEN 'too_long'
            WHEN kind IN ('when_where', 'measure') AND is_number AND NOT fits THEN 'out_of_range'
            WHEN kind = 'when_where' AND regexp_full_match(token, '[+-]?(nan|inf|infinity)')
                THEN 'out_of_range'
            WHEN kind = 'measure' AND NOT is_number AND text <> '' AND token <> 'null'
                THEN 'not_a_number'
       END AS fault,
       kind = 'when_where' AND text <> '' AND NOT is_number AND fault IS NULL AS zeroed,
       CASE WHEN fault IS NOT NULL OR kind = 'unread' THEN NULL
            WHEN kind = 'when_where' THEN coalesce(parsed, 0) ELSE parsed END AS number,
       CASE WHEN fault IS NOT NULL THEN NULL WHEN kind = 'label' THEN token ELSE text END AS words
FROM numbers
