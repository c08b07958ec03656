-- The categories of the stringent definition.
SELECT DISTINCT pasc AS ccsr_category
FROM pasc_definition
WHERE selected_stringent = 1 AND pasc IS NOT NULL
