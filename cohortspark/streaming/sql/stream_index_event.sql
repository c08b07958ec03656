-- uses: covid_index_event
SELECT * FROM covid_index_event
