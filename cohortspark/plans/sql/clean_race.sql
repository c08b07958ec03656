-- uses: labelled_demographics
SELECT site, race_code AS code, count(*) AS row_count, race AS label,
       race IS DISTINCT FROM race_code AS is_recoded
FROM labelled_demographics
GROUP BY ALL
