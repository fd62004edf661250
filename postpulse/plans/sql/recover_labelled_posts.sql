WITH marked AS (
    SELECT *, nullif(regexp_extract(line, '\|{5}(positive|neutral|negative)$', 1), '') AS label
    FROM labelled_lines
),
recovered AS (
    SELECT
        min(line_id) AS line_id,
        received_at,
        count(*)::INTEGER AS n_lines,
        string_agg(line[:length(line) - coalesce(length(label) + 5, 0)], chr(10) ORDER BY line_id)
            AS text,
        max(label) AS label
    FROM (
        SELECT *, count(label) OVER (PARTITION BY received_at ORDER BY line_id DESC) AS post
        FROM marked
    )
    GROUP BY received_at, post
)
SELECT
    *,
    list_sort(ARRAY(SELECT DISTINCT topic FROM topic_tags WHERE contains(lower(text), lower(tag))))
        AS topics
FROM recovered
