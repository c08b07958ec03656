-- uses: labelled_demographics
SELECT race, hispanic, race_ethnicity, count(*) AS row_count
FROM labelled_demographics
GROUP BY ALL
