-- uses: dated_prescriptions, covid_index_event
SELECT syn_pt_id, atc_code, min(started - index_date)::INT AS days_incidence,
       min(started) AS date_incidence
FROM (SELECT *, coalesce(rx_start_date, rx_order_date) AS started FROM dated_prescriptions)
JOIN covid_index_event USING (syn_pt_id)
WHERE atc_code IS NOT NULL AND started <= DATE '2022-07-30'
  AND (started - index_date <= -8 OR started - index_date BETWEEN 31 AND 180)
GROUP BY syn_pt_id, atc_code
HAVING min(started - index_date) > 0
