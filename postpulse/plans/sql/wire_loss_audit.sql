WITH ends AS (SELECT topic, regexp_split_to_array(text, '[\r\n]')[-1] AS line FROM topic_posts),
fates AS (
    SELECT
        topic,
        EXISTS (
            FROM topic_tags listed
            WHERE listed.topic = ends.topic AND contains(lower(line), lower(tag))
        ) AS arrives,
        contains(line, '|||||') OR ends_with(line, '|') AS has_pipes
    FROM ends
)
SELECT
    topic,
    count(*) AS n,
    count(*) FILTER (arrives AND NOT has_pipes) AS intact,
    count(*) FILTER (arrives AND has_pipes) AS garbled,
    count(*) FILTER (NOT arrives) AS lost
FROM fates
GROUP BY topic
