-- Raw grades failing a validation rule, with the first failing reason.
SELECT * FROM (
    SELECT n.*, CASE
    WHEN n.type_evaluation IS NULL THEN 'type_manquant'
    WHEN n.date_evaluation IS NULL THEN 'date_manquante'
    WHEN m.id_matiere IS NULL THEN 'matiere_inconnue'
    WHEN e.id_etudiant IS NULL THEN 'etudiant_inconnu'
    WHEN c.id_classe IS NULL THEN 'classe_inconnue'
    WHEN n.valeur < 0 OR n.valeur > 20 THEN 'valeur_hors_bornes'
END AS motif
    FROM (SELECT DISTINCT * FROM note) n
LEFT JOIN matiere m ON n.id_matiere = m.id_matiere
LEFT JOIN etudiant e ON n.id_etudiant = e.id_etudiant
LEFT JOIN classe c ON e.id_classe = c.id_classe)
WHERE motif IS NOT NULL
