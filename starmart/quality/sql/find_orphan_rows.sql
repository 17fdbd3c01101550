SELECT table_name, row_id, second_id,
    string_agg(column_name, ',' ORDER BY column_position) AS broken_columns,
    string_agg(cell, ',' ORDER BY column_position) AS missing_ids
FROM broken_links
GROUP BY table_name, row_id, second_id, row_no
