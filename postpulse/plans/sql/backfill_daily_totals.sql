SELECT day, term, n, (sum(n) OVER (PARTITION BY term ORDER BY day))::BIGINT AS total
FROM (
    SELECT ts::DATE AS day, term, count(*) AS n
    FROM post_tokens JOIN watched USING (term)
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
