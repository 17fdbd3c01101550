-- Without sales_key, which numbers the rows in no particular order.
SELECT * FROM unnumbered_fact
