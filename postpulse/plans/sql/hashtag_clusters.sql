WITH RECURSIVE links AS MATERIALIZED (
    SELECT tag_a, tag_b FROM hashtag_meetings WHERE n >= 2 AND 20 * n >= n_a + n_b - n
),
reached AS (
    SELECT tag_a AS origin, tag_a AS hashtag FROM links GROUP BY tag_a HAVING tag_a < min(tag_b)
    UNION
    SELECT origin, tag_b FROM reached JOIN links ON hashtag = tag_a
),
members AS (SELECT hashtag, min(origin) AS cluster FROM reached GROUP BY hashtag),
degrees AS (SELECT tag_a AS hashtag, count(*) AS degree FROM links GROUP BY tag_a)
SELECT hashtag, cluster, count(*) OVER (PARTITION BY cluster) AS size, degree AS links
FROM members JOIN degrees USING (hashtag)
