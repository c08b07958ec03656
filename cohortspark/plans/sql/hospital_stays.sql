-- uses: covid_index_event
WITH spans AS (
    SELECT DISTINCT site || '_' || patid AS syn_pt_id, encounterid, admit_date,
           if(discharge_date > admit_date, discharge_date, admit_date) AS last_day
    FROM encounter
    WHERE enc_type IN ('IP', 'EI') AND patid IS NOT NULL AND admit_date IS NOT NULL
), openings AS (
    SELECT DISTINCT syn_pt_id, admit_date AS stay_start
    FROM spans s
    WHERE NOT EXISTS (FROM spans earlier
                      WHERE earlier.syn_pt_id = s.syn_pt_id
                        AND earlier.admit_date < s.admit_date AND earlier.last_day >= s.admit_date)
), stays AS (
    SELECT s.syn_pt_id, stay_start, max(last_day) AS stay_end,
           count(DISTINCT encounterid) AS encounters
    FROM spans s
    ASOF JOIN openings o ON s.syn_pt_id = o.syn_pt_id AND admit_date >= stay_start
    GROUP BY ALL
)
SELECT stays.*, (stay_start - index_date)::INT AS days_from_index,
       (lead(stay_start) OVER (PARTITION BY syn_pt_id ORDER BY stay_start) - stay_end)::INT
           AS days_to_readmission
FROM stays
LEFT JOIN covid_index_event USING (syn_pt_id)
