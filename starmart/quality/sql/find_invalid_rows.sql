SELECT table_name, row_id, column_name,
    CASE
        WHEN required AND cell IS NULL THEN 'missing'
        WHEN column_name IN ('duration_ms', 'quantity') AND try_cast(cell AS DOUBLE) <= 0
            OR column_name IN ('unit_price', 'total') AND try_cast(cell AS DOUBLE) < 0 THEN 'range'
        WHEN cell != trim(cell, ' ') AND table_name || '.' || column_name
            IN ('store_customer.first_name', 'employee.last_name', 'track.track_name') THEN 'padded'
        WHEN table_name = 'store_customer' AND column_name = 'country'
            AND cell IN ('United States', 'US', 'United Kingdom', 'GB') THEN 'country'
        WHEN data_type = 'timestamp_ntz'
            AND try_cast(cell AS TIMESTAMP) > TIMESTAMP '2025-01-01' THEN 'future'
    END AS rule_name,
    count(*) AS row_count
FROM raw_cells
WHERE rule_name IS NOT NULL
GROUP BY ALL
