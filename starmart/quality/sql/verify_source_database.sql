WITH checks AS (
    SELECT DISTINCT table_name, 'unique_key' AS check_name FROM declared_columns
    UNION SELECT unnest(['track', 'invoice', 'invoice_line']), 'range'
    UNION SELECT unnest(['album', 'store_customer', 'employee', 'track']), 'required'
    UNION SELECT table_name, 'foreign_key' FROM declared_columns WHERE parent != table_name
    UNION SELECT unnest(['store_customer', 'employee', 'track']), 'trimmed'
    UNION SELECT 'store_customer', 'country'
), offenders AS (
    SELECT table_name, 'unique_key' AS check_name FROM raw_rows
    GROUP BY table_name, row_id, second_id HAVING count(*) > 1
    UNION ALL SELECT 'track', 'range' FROM track WHERE duration_ms <= 0 OR unit_price < 0
    UNION ALL SELECT 'invoice', 'range' FROM invoice WHERE total < 0
    UNION ALL SELECT 'invoice_line', 'range' FROM invoice_line WHERE quantity <= 0 OR unit_price < 0
    UNION ALL SELECT 'album', 'required' FROM album WHERE album_title IS NULL OR artist_id IS NULL
    UNION ALL SELECT 'store_customer', 'required' FROM store_customer
    WHERE first_name IS NULL OR last_name IS NULL OR email IS NULL
    UNION ALL SELECT 'employee', 'required' FROM employee
    WHERE first_name IS NULL OR last_name IS NULL
    UNION ALL SELECT 'track', 'required' FROM track
    WHERE track_name IS NULL OR media_type_id IS NULL OR duration_ms <= 0 OR unit_price < 0
    UNION ALL SELECT table_name, 'foreign_key' FROM broken_links
    WHERE parent != table_name GROUP BY table_name, row_no
    UNION ALL SELECT table_name, 'trimmed' FROM raw_cells
    WHERE cell != trim(cell, ' ') AND table_name || '.' || column_name
        IN ('store_customer.first_name', 'employee.last_name', 'track.track_name')
    UNION ALL SELECT 'store_customer', 'country' FROM store_customer
    WHERE country IN ('United States', 'US', 'United Kingdom', 'GB') GROUP BY country
)
SELECT c.*, count(o.check_name) AS violations, count(o.check_name) = 0 AS passed
FROM checks c LEFT JOIN offenders o USING (table_name, check_name)
GROUP BY ALL
