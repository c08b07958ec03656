-- uses: indication_table
SELECT DISTINCT * FROM indication_table
