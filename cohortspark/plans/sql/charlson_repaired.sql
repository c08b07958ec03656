-- uses: covid_index_event, charlson_score, category_weights, align_to_index
WITH repaired AS (
    SELECT ordinal, category,
           CASE WHEN trim(dx, ' ') IN ('42', '43', '44') THEN '0' || trim(dx, ' ')
                ELSE regexp_replace(trim(dx, ' '), '^(...)(.+)$', '\1.\2')
           END AS prefix
    FROM charlson_mapping
), winners AS (
    SELECT dx, arg_min(category, ordinal) AS category
    FROM (SELECT DISTINCT dx FROM diagnosis)
    JOIN repaired ON starts_with(dx, prefix)
    GROUP BY dx
), totals AS (
    SELECT syn_pt_id, sum(weight)::INT AS total
    FROM (SELECT DISTINCT syn_pt_id, category
          FROM align_to_index JOIN winners USING (dx)
          WHERE admit_date <= index_date)
    JOIN category_weights USING (category)
    GROUP BY syn_pt_id
)
SELECT syn_pt_id, coalesce(cci_score, 0) AS cci_score, coalesce(total, 0) AS cci_score_repaired,
       CASE WHEN total >= 4 THEN '4+' WHEN total >= 1 THEN '1-3' WHEN total < 0 THEN NULL ELSE '0'
       END AS cci_category_repaired
FROM covid_index_event
LEFT JOIN charlson_score USING (syn_pt_id)
LEFT JOIN totals USING (syn_pt_id)
