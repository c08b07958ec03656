-- uses: labelled_demographics
SELECT syn_pt_id, sex, race, hispanic
FROM labelled_demographics
