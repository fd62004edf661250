WITH places AS (
    SELECT text, copies, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT text, count(*) AS copies, regexp_extract_all(lower(text), '[^ \r\n]+') AS tokens
        FROM english_posts
        GROUP BY text
    )
),
counts AS (
    SELECT centre.token AS keyword, near.token, sum(centre.copies)::BIGINT AS n
    FROM (SELECT * FROM places WHERE token IN (SELECT term FROM keywords)) centre
    JOIN places near USING (text)
    WHERE abs(near.place - centre.place) BETWEEN 1 AND 3
    GROUP BY ALL
)
SELECT
    keyword,
    token,
    row_number() OVER (PARTITION BY keyword ORDER BY n DESC, token)::INTEGER AS rank,
    n
FROM counts
QUALIFY rank <= 50
