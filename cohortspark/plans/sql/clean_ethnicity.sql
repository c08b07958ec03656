-- uses: labelled_demographics
SELECT site, hispanic_code AS code, count(*) AS row_count, hispanic AS label,
       hispanic IS DISTINCT FROM hispanic_code AS is_recoded
FROM labelled_demographics
GROUP BY ALL
