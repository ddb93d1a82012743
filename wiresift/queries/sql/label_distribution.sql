WITH pairs AS (
    SELECT category AS label, subcategory AS sub_label, count(*) AS n_records,
           sum(count(*)) OVER (PARTITION BY category)::BIGINT AS n_label, count(*) / sum(count(*)) OVER () AS share
    FROM flow_records
    GROUP BY category, subcategory
)
SELECT *, (lower(label) != 'normal')::INTEGER AS is_attack,
       row_number() OVER (ORDER BY n_label DESC, label NULLS LAST, n_records DESC, sub_label NULLS LAST)::INTEGER
           AS rank_no
FROM pairs
