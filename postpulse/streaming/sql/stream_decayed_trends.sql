WITH scores AS (
    SELECT
        hashtag,
        sum(pow(0.5, date_diff('microsecond', ts, (SELECT max(ts) FROM posts)) / 21.6e9)) AS score,
        count(*) AS n
    FROM posts JOIN text_hashtag_uses USING (text)
    WHERE ts IS NOT NULL
    GROUP BY hashtag
)
SELECT row_number() OVER (ORDER BY score DESC, hashtag)::INTEGER AS rank, *
FROM scores
QUALIFY rank <= 10
