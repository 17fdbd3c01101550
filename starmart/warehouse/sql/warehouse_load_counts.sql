-- The counts of a load into an empty warehouse.
SELECT table_name, size AS rows_inserted, size AS rows_stored, size AS highest_key
FROM warehouse_sizes
