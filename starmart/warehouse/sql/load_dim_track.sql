SELECT track_id, track_key, track_name, album_key, media_type_key, genre_key, composer,
    duration_ms, size_bytes, artist_key AS album_artist_key
FROM tracks
LEFT JOIN albums USING (album_id)
LEFT JOIN artists USING (artist_id)
LEFT JOIN genres USING (genre_id)
LEFT JOIN media_types USING (media_type_id)
