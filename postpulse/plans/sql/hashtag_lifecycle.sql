WITH uses AS (SELECT hashtag, ts FROM posts JOIN text_hashtags USING (text) WHERE ts IS NOT NULL),
peaks AS (
    SELECT hashtag, date_trunc('hour', ts) AS peak_hour, count(*) AS peak_n
    FROM uses
    GROUP BY hashtag, peak_hour
    QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY peak_n DESC, peak_hour) = 1
)
SELECT
    hashtag,
    count(*) AS n,
    min(ts) AS first_ts,
    list(ts ORDER BY ts)[(count(*) + 1) // 2] AS half_ts,
    max(ts) AS last_ts,
    peak_hour,
    peak_n,
    count(DISTINCT ts::DATE)::INTEGER AS active_days
FROM uses JOIN peaks USING (hashtag)
GROUP BY hashtag, peak_hour, peak_n
