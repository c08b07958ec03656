-- uses: labelled_demographics
SELECT syn_pt_id, birth_date, age_as_of_today, age_as_of_today_group
FROM labelled_demographics
