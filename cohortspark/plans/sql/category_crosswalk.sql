-- uses: tag_category
SELECT ccsr_category, count(*) AS diagnoses, organ_system, color
FROM tag_category
LEFT JOIN system_crosswalk USING (ccsr_category)
GROUP BY ALL
