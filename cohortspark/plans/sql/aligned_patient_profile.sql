-- uses: align_to_index, charlson_score, outcome_definition, onset_intervals
WITH firsts AS (
    SELECT syn_pt_id, pasc_name_simple AS name, min(days_from_index) AS first_offset,
           min(admit_date) AS first_date
    FROM align_to_index
    JOIN outcome_definition ON i10_code = dx
    WHERE name IS NOT NULL AND (days_from_index <= -7 OR days_from_index BETWEEN 30 AND 180)
    GROUP BY syn_pt_id, name
), summaries AS (
    SELECT syn_pt_id, bool_or(first_offset > 30) AS has_new, min(first_date) AS earliest_date,
           first(name ORDER BY first_offset, name) FILTER (first_offset > 0) AS subphenotype_name,
           min(first_offset) FILTER (first_offset > 0) AS subphenotype_days,
           string_agg(name, '|' ORDER BY name) FILTER (first_offset > 30) AS new_names,
           string_agg(name, '|' ORDER BY name) FILTER (first_offset < -7) AS old_names
    FROM firsts
    GROUP BY syn_pt_id
)
SELECT syn_pt_id, coalesce(cci_score, 0) AS cci_score,
       if(cci_score IS NULL, '0', cci_category) AS cci_category,
       coalesce(has_new, false)::INT AS pasc_yn, subphenotype_name, subphenotype_days,
       interval_label AS subphenotype_interval, coalesce(new_names, '') AS new_categories,
       coalesce(old_names, '') AS preexisting_categories, earliest_date
FROM (SELECT DISTINCT syn_pt_id FROM align_to_index)
LEFT JOIN charlson_score USING (syn_pt_id)
LEFT JOIN summaries USING (syn_pt_id)
LEFT JOIN onset_intervals ON subphenotype_days BETWEEN first_day AND last_day
