-- uses: distinct_events
WITH settings(blackout_end, horizon) AS (
    VALUES (14, 180), (30, 180), (60, 180), (90, 180), (14, 365), (30, 365), (60, 365), (90, 365)
), incident AS (
    SELECT blackout_end, horizon, syn_pt_id, ccsr_category
    FROM distinct_events
    JOIN settings ON days_from_index NOT BETWEEN -7 AND blackout_end AND days_from_index <= horizon
    GROUP BY ALL
    HAVING min(days_from_index) > 0
)
SELECT blackout_end, horizon, ccsr_category, count(DISTINCT syn_pt_id) AS patients
FROM incident
GROUP BY blackout_end, horizon, ROLLUP (ccsr_category)
