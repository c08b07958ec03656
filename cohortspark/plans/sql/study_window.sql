-- uses: indication_table
SELECT *
FROM indication_table
WHERE syn_pt_id IS NOT NULL AND index_date BETWEEN DATE '2020-03-01' AND DATE '2022-07-30'
