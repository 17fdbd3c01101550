WITH runs AS (
    SELECT *, unnest([1, 2, 3]) AS load_run,
        if(table_name IN ('dim_employee', 'dim_customer', 'dim_date', 'fact_sales'), 2, 1)
            AS filled_by
    FROM warehouse_sizes
)
SELECT load_run, table_name, if(load_run = filled_by, size, 0) AS rows_inserted,
    if(load_run >= filled_by, size, 0) AS rows_stored, rows_stored AS highest_key
FROM runs
