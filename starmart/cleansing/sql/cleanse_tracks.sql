SELECT * EXCLUDE (track_key) REPLACE (
    trim(coalesce(track_name, 'Unknown'), ' ') AS track_name, trim(composer, ' ') AS composer
)
FROM kept_tracks
