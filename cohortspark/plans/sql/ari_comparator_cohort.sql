-- uses: ari_lookup, indication_table
SELECT syn_pt_id, admit_date AS index_date, dx, concept_name,
       count(DISTINCT admit_date) OVER (PARTITION BY syn_pt_id) AS eligible_days
FROM ari_lookup a
WHERE syn_pt_id IS NOT NULL AND admit_date BETWEEN DATE '2020-03-01' AND DATE '2022-07-30'
  AND NOT EXISTS (FROM indication_table i
                  WHERE i.syn_pt_id = a.syn_pt_id AND i.index_date <= a.admit_date + 180
                    AND (index_type = 'covid_dx' OR index_result = 'positive'))
QUALIFY row_number() OVER (PARTITION BY syn_pt_id ORDER BY admit_date, dx) = 1
