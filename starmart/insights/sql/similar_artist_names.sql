WITH spellings AS (
    SELECT translate(
        trim(artist_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS spelling, min(artist_id) AS first_id, count(*) AS ids
    FROM artists WHERE trim(artist_name, ' ') != '' GROUP BY ALL
), deletions AS (
    SELECT spelling, place,
        substring(spelling, 1, place - 1) || substring(spelling, place + 1) AS rest
    FROM (SELECT spelling, unnest(generate_series(1, length(spelling))) AS place FROM spellings)
), near AS (
    SELECT a.spelling AS name_a, b.spelling AS name_b
    FROM deletions a JOIN deletions b USING (place, rest) WHERE a.spelling < b.spelling
    UNION
    SELECT least(spelling, rest), greatest(spelling, rest) FROM deletions
)
SELECT name_a, name_b, a.first_id AS artist_a, b.first_id AS artist_b,
    a.ids AS count_a, b.ids AS count_b
FROM near JOIN spellings a ON a.spelling = name_a JOIN spellings b ON b.spelling = name_b
