WITH entries AS (SELECT DISTINCT list_name, lower(term) AS term FROM watch_terms WHERE term <> '')
SELECT
    list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, term)::INTEGER AS rank,
    term,
    count(*) AS n
FROM post_tokens JOIN entries USING (term)
GROUP BY list_name, term
QUALIFY rank <= 10
