WITH pieces AS (
    SELECT text, unnest(regexp_extract_all(lower(cleaned), '[^\t-\r\x{85}\p{Z}]+')) AS piece
    FROM text_cleaned
),
balances AS (
    SELECT
        text,
        count_if(piece IN ('good', 'great', 'love', '😀', '👍'))
            - count_if(piece IN ('bad', 'awful', 'hate', '😞', '👎')) AS balance
    FROM pieces
    GROUP BY text
),
totals AS (
    SELECT
        ['negative', 'neutral', 'positive'][2 + sign(balance)] || '|' || topic AS key,
        count(*) AS n
    FROM english_feed JOIN text_topics USING (text) JOIN balances USING (text)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n DESC, key)::INTEGER AS rank, key, n FROM totals
