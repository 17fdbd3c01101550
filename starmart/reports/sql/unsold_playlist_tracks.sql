WITH listed AS (
    SELECT track_id, track_name, count(DISTINCT playlist_id) AS playlist_count
    FROM tracks JOIN playlist_track USING (track_id) JOIN playlists USING (playlist_id)
    GROUP BY ALL
)
SELECT *,
    (SELECT max(sale_date) FROM sales s WHERE s.track_id = listed.track_id AND sale_year < 2023)
        AS last_sold
FROM listed
WHERE track_id NOT IN (SELECT track_id FROM sales WHERE sale_year = 2023)
