-- uses: criteria_flags
SELECT * EXCLUDE (syn_pt_id), count(*) AS patients
FROM criteria_flags
WHERE positive_lab OR any_dx OR complications OR coded_pasc OR paxlovid OR remdesivir
GROUP BY ALL
