-- Exact distinct students per raw subject id (the estimate must be within 5%).
SELECT id_matiere, CAST(count(DISTINCT id_etudiant) AS DOUBLE) AS nb_etudiants_estime
FROM note WHERE id_etudiant IS NOT NULL
GROUP BY id_matiere
