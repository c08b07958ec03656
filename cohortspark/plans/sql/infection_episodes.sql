-- uses: indication_table
WITH RECURSIVE evidence AS (
    SELECT DISTINCT syn_pt_id, index_date
    FROM indication_table
    WHERE (index_type = 'covid_dx' OR index_result = 'positive')
      AND syn_pt_id IS NOT NULL AND index_date IS NOT NULL
), starts AS (
    SELECT syn_pt_id, 1 AS episode_no, min(index_date) AS start_date
    FROM evidence
    GROUP BY syn_pt_id
    UNION ALL
    SELECT syn_pt_id, episode_no + 1, min(index_date)
    FROM starts
    JOIN evidence USING (syn_pt_id)
    WHERE index_date > start_date + 90
    GROUP BY syn_pt_id, episode_no
)
SELECT syn_pt_id, episode_no, start_date, max(index_date) AS last_date,
       count(*)::INT AS evidence_days
FROM starts
JOIN evidence USING (syn_pt_id)
WHERE index_date BETWEEN start_date AND start_date + 90
GROUP BY ALL
