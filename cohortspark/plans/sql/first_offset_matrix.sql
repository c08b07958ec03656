-- uses: distinct_events
SELECT syn_pt_id, ccsr_category, min(days_from_index) AS first_offset
FROM distinct_events
WHERE days_from_index <= -7 OR days_from_index BETWEEN 30 AND 180
GROUP BY syn_pt_id, ccsr_category
