-- Prescriptions with a patient key, and a start date where the text is exactly a valid day.
SELECT * REPLACE (
           CASE WHEN regexp_full_match(rx_start_date, '\d{4}-\d{2}-\d{2}')
                     AND rx_start_date >= '0001'
                THEN try_cast(rx_start_date AS DATE)
           END AS rx_start_date),
       rx_start_date AS start_text, site || '_' || patid AS syn_pt_id
FROM prescribing
