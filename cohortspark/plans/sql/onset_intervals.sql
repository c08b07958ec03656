-- The five intervals, with their first and last day.
SELECT *
FROM (VALUES ('30-59', 30, 59), ('60-89', 60, 89), ('90-119', 90, 119), ('120-149', 120, 149),
             ('150+', 150, 180)) AS intervals(interval_label, first_day, last_day)
