WITH merges AS (
    SELECT *, min(playlist_id) OVER (PARTITION BY playlist_name) AS kept_id FROM playlists
)
SELECT coalesce(kept_id, playlist_id) AS playlist_id, track_id, playlist_name,
    count(*) AS source_rows
FROM playlist_track LEFT JOIN merges USING (playlist_id)
GROUP BY 1, 2, 3
