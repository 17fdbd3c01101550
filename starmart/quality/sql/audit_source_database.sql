WITH contents AS (
    SELECT table_name, row_no, list(cell ORDER BY column_position) AS content
    FROM raw_cells WHERE column_position > 1 AND table_name != 'playlist_track' GROUP BY ALL
), findings AS (
    SELECT table_name, 'null_required' AS check_name, column_name FROM raw_cells
    WHERE required AND cell IS NULL
    UNION ALL
    SELECT table_name, 'foreign_key', column_name FROM broken_links
    UNION ALL
    SELECT table_name, 'negative', column_name FROM raw_cells
    WHERE column_name IN ('unit_price', 'quantity', 'total', 'duration_ms', 'size_bytes')
        AND try_cast(cell AS DOUBLE) < 0
    UNION ALL
    SELECT table_name, 'future_date', column_name FROM raw_cells
    WHERE column_name IN ('invoice_date', 'birth_date', 'hire_date')
        AND try_cast(cell AS TIMESTAMP) > TIMESTAMP '2025-01-01'
    UNION ALL
    SELECT table_name, 'duplicate_key', '*' FROM raw_rows
    GROUP BY table_name, row_id, second_id HAVING count(*) > 1
    UNION ALL
    SELECT table_name, 'redundant_rows', '*' FROM contents
    GROUP BY table_name, content HAVING count(*) > 1
)
SELECT *, count(*) AS violations FROM findings GROUP BY ALL
