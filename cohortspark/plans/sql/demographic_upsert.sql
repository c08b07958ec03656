SELECT site, patid, birth_date, sex, race, hispanic,
       min(loaded_at) OVER (PARTITION BY site, patid) AS first_loaded_at, loaded_at
FROM demographic
QUALIFY row_number() OVER (PARTITION BY site, patid ORDER BY loaded_at DESC) = 1
