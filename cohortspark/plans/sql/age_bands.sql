-- The ten bands, with their lowest and highest whole age.
SELECT *
FROM (VALUES ('<1', 0, 0), ('1-4', 1, 4), ('5-9', 5, 9), ('10-15', 10, 15), ('16-20', 16, 20),
             ('21-35', 21, 35), ('36-45', 36, 45), ('46-55', 46, 55), ('56-65', 56, 65),
             ('66+', 66, 10000)) AS bands(age_band, youngest, oldest)
