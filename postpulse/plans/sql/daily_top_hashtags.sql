WITH counts AS (
    SELECT ts::DATE AS day, coalesce(lang, 'und') AS lang, hashtag, count(*) AS n
    FROM posts JOIN text_hashtag_uses USING (text)
    WHERE ts IS NOT NULL
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day, lang ORDER BY n DESC, hashtag)::INTEGER AS rank
    FROM counts
)
SELECT today.day, today.lang, today.hashtag, today.rank, today.n, earlier.rank AS previous_rank
FROM ranked today
LEFT JOIN ranked earlier
    ON earlier.day = today.day - 1 AND earlier.lang = today.lang AND earlier.hashtag = today.hashtag
WHERE today.rank <= 10
