-- uses: lab_indications, rx_indications
SELECT DISTINCT syn_pt_id, test.index_date AS test_date, drug.index_date AS treatment_date,
       (drug.index_date - test.index_date)::INT AS days_to_treatment
FROM lab_indications test
JOIN rx_indications drug USING (syn_pt_id)
WHERE test.index_result = 'positive' AND drug.index_date - test.index_date BETWEEN 0 AND 5
