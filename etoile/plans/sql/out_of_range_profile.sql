-- Raw graded rows, rows below 0 and rows above 20 per subject id.
SELECT id_matiere, count(*) AS nb_notes,
       count(*) FILTER (WHERE valeur < 0) AS nb_sous_zero,
       count(*) FILTER (WHERE valeur > 20) AS nb_sur_vingt
FROM (SELECT DISTINCT * FROM note)
WHERE valeur IS NOT NULL
GROUP BY id_matiere
