-- uses: covid_index_event, latest_demographics
SELECT syn_pt_id, birth_date, index_date,
       (index_date - birth_date) / 365.2425::DOUBLE AS age_as_of_index, age_as_of_today
FROM covid_index_event
LEFT JOIN latest_demographics USING (syn_pt_id)
