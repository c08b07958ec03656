-- uses: labelled_demographics
SELECT site, sex_code AS code, count(*) AS row_count, sex AS label,
       sex IS DISTINCT FROM sex_code AS is_recoded
FROM labelled_demographics
GROUP BY ALL
