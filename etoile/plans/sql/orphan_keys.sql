-- NULL and dangling references per foreign key.
SELECT 'note.id_etudiant' AS relation, count(*) AS nb_lignes,
       count(*) FILTER (WHERE c.id_etudiant IS NULL) AS nb_null,
       count(*) FILTER (WHERE c.id_etudiant IS NOT NULL AND NOT EXISTS (SELECT 1 FROM etudiant p WHERE p.id_etudiant = c.id_etudiant)) AS nb_orphelins
FROM (SELECT DISTINCT * FROM note) c
UNION ALL
SELECT 'note.id_matiere' AS relation, count(*) AS nb_lignes,
       count(*) FILTER (WHERE c.id_matiere IS NULL) AS nb_null,
       count(*) FILTER (WHERE c.id_matiere IS NOT NULL AND NOT EXISTS (SELECT 1 FROM matiere p WHERE p.id_matiere = c.id_matiere)) AS nb_orphelins
FROM (SELECT DISTINCT * FROM note) c
UNION ALL
SELECT 'etudiant.id_classe' AS relation, count(*) AS nb_lignes,
       count(*) FILTER (WHERE c.id_classe IS NULL) AS nb_null,
       count(*) FILTER (WHERE c.id_classe IS NOT NULL AND NOT EXISTS (SELECT 1 FROM classe p WHERE p.id_classe = c.id_classe)) AS nb_orphelins
FROM (SELECT DISTINCT * FROM etudiant) c
UNION ALL
SELECT 'inscription.id_etudiant' AS relation, count(*) AS nb_lignes,
       count(*) FILTER (WHERE c.id_etudiant IS NULL) AS nb_null,
       count(*) FILTER (WHERE c.id_etudiant IS NOT NULL AND NOT EXISTS (SELECT 1 FROM etudiant p WHERE p.id_etudiant = c.id_etudiant)) AS nb_orphelins
FROM (SELECT DISTINCT * FROM inscription) c
UNION ALL
SELECT 'inscription.id_classe' AS relation, count(*) AS nb_lignes,
       count(*) FILTER (WHERE c.id_classe IS NULL) AS nb_null,
       count(*) FILTER (WHERE c.id_classe IS NOT NULL AND NOT EXISTS (SELECT 1 FROM classe p WHERE p.id_classe = c.id_classe)) AS nb_orphelins
FROM (SELECT DISTINCT * FROM inscription) c
