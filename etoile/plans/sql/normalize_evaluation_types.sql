-- Raw type spellings, their normalised form and row counts.
SELECT type_evaluation AS type_brut, lower(trim(type_evaluation)) AS type_normalise, count(*) AS nb_lignes
FROM (SELECT DISTINCT * FROM note)
GROUP BY type_evaluation
