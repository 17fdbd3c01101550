SELECT d.table_name, d.column_name, d.column_position, d.data_type, d.width AS declared_width,
    d.required AS is_required,
    d.column_position = 1 OR d.table_name = 'playlist_track' AS is_primary_key,
    d.parent AS parent_table, p.column_name AS parent_column,
    (SELECT count(*) FROM raw_rows r WHERE r.table_name = d.table_name) AS row_count
FROM declared_columns d
LEFT JOIN declared_columns p ON p.table_name = d.parent AND p.column_position = 1
