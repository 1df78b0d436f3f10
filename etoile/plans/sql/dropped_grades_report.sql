-- Grades kept in the fact and grades dropped, by first reason.
SELECT coalesce(CASE
    WHEN n.type_evaluation IS NULL THEN 'type_manquant'
    WHEN n.date_evaluation IS NULL THEN 'date_manquante'
    WHEN m.id_matiere IS NULL THEN 'matiere_inconnue'
    WHEN e.id_etudiant IS NULL THEN 'etudiant_inconnu'
    WHEN c.id_classe IS NULL THEN 'classe_inconnue'
    
END, 'conserve') AS motif, count(*) AS nb_lignes
FROM (SELECT DISTINCT * FROM note) n
LEFT JOIN matiere m ON n.id_matiere = m.id_matiere
LEFT JOIN etudiant e ON n.id_etudiant = e.id_etudiant
LEFT JOIN classe c ON e.id_classe = c.id_classe
GROUP BY 1
