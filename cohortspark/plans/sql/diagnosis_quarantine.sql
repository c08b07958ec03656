SELECT site, diagnosisid, patid, admit_date, dx,
       CASE WHEN patid IS NULL THEN 'no_patient'
            WHEN admit_date IS NULL THEN 'no_date'
            WHEN admit_date <= DATE '1900-01-01'
                 OR admit_date > make_timestamp(epoch_us(loaded_at))::DATE THEN 'implausible_date'
            WHEN dx IS NULL OR dx = '' THEN 'no_code'
            WHEN NOT regexp_full_match(dx, '[A-Z0-9][0-9][A-Z0-9](\.[A-Z0-9]{1,4})?')
                THEN 'malformed_code'
       END AS reason
FROM diagnosis
WHERE reason IS NOT NULL
