WITH codes AS (
    SELECT billing_postal_code AS raw_code, count(*) AS row_count FROM invoice GROUP BY ALL
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            raw_code, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        ) THEN try_cast(trim(raw_code, ' ') AS DECIMAL(38, 22)) END AS number
    FROM codes
)
SELECT raw_code,
    CASE WHEN abs(number) < 1000000000000000 THEN trunc(number)::BIGINT END AS numeric_code,
    row_count
FROM parsed
