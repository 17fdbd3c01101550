SELECT genre_id, track_id, (sum(count(*)) OVER (PARTITION BY genre_id))::BIGINT AS genre_lines,
    count(*) AS approx_lines
FROM sales
GROUP BY genre_id, track_id
QUALIFY 100 * approx_lines >= genre_lines
