SELECT table_name, row_id, column_name, length(cell)::INT AS raw_length,
    substring(cell, 1, width) AS fitted_text
FROM raw_cells
WHERE length(cell) > width
