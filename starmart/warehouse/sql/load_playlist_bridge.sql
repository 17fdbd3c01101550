WITH bridge AS (
    SELECT playlist_id, track_id, 1 / count(*) OVER (PARTITION BY track_id) AS weight
    FROM (SELECT DISTINCT * FROM playlist_track)
    SEMI JOIN playlists USING (playlist_id)
    SEMI JOIN tracks USING (track_id)
), track_revenue AS (
    SELECT track_id, sum(amount) AS revenue FROM sales GROUP BY track_id
)
SELECT playlist_id, row_number() OVER (ORDER BY playlist_id) AS playlist_key, playlist_name,
    count(weight) AS track_count,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS full_revenue,
    coalesce(sum(weight * revenue), 0) AS allocated_revenue
FROM playlists LEFT JOIN bridge USING (playlist_id) LEFT JOIN track_revenue USING (track_id)
GROUP BY playlist_id, playlist_name
