WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY album_id) AS baskets
    FROM (SELECT DISTINCT invoice_id, album_id FROM sales WHERE album_id IS NOT NULL)
)
SELECT a.album_id AS album_a, b.album_id AS album_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT invoice_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.album_id < b.album_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
