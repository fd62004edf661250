-- Cuts the text into runs of word characters, each with the two characters before it.
WITH runs AS (
    SELECT
        unnest(regexp_extract_all(' ' || lower(text), '[^\p{L}\p{N}_]{0,2}[\p{L}\p{N}_]+')) AS run
    FROM english_posts
),
alone AS (
    SELECT regexp_extract(run, '[\p{L}\p{N}_]+') AS term FROM runs
    UNION ALL
    SELECT regexp_extract(run, '^[^\p{L}\p{N}_](#.+)', 1) FROM runs
)
SELECT *, found - counted AS missed
FROM (
    SELECT
        term,
        (SELECT count(*) FROM post_tokens WHERE term = watched.term) AS counted,
        (SELECT count(*) FROM alone WHERE term = watched.term) AS found
    FROM watched
)
