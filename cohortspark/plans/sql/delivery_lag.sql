WITH events AS (
    SELECT 'encounter' AS table_name, site, admit_date AS event_date, loaded_at FROM encounter
    UNION ALL SELECT 'diagnosis', site, admit_date, loaded_at FROM diagnosis
    UNION ALL SELECT 'lab_result_cm', site, result_date, loaded_at FROM lab_result_cm
    UNION ALL SELECT 'prescribing', site, rx_order_date, loaded_at FROM prescribing
    UNION ALL SELECT 'immunization', site, vx_admin_date, loaded_at FROM immunization
    UNION ALL SELECT 'death', site, death_date, loaded_at FROM death
), ranked AS (
    SELECT table_name, site, (make_timestamp(epoch_us(loaded_at))::DATE - event_date)::INT AS delay,
           row_number() OVER (PARTITION BY table_name, site ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY table_name, site) AS row_count
    FROM events
    WHERE event_date > DATE '1900-01-01' AND delay >= 0
)
SELECT table_name, site, row_count,
       min(delay) FILTER (100 * place >= 50 * row_count) AS days_to_50,
       min(delay) FILTER (100 * place >= 90 * row_count) AS days_to_90,
       min(delay) FILTER (100 * place >= 99 * row_count) AS days_to_99
FROM ranked
GROUP BY ALL
