-- Grade indicators for every subset of school year, study level, track and subject.
WITH graded AS (
    SELECT CAST(year(n.date_evaluation) - CASE WHEN month(n.date_evaluation) >= 9 THEN 0 ELSE 1 END AS INTEGER) AS annee_rentree,
           c.niveau, c.filiere, n.id_matiere, n.id_etudiant, n.valeur,
           CAST(round(n.valeur * 100) AS BIGINT) AS centiemes
    FROM (SELECT DISTINCT * FROM note) n
    JOIN matiere m ON n.id_matiere = m.id_matiere
    JOIN etudiant e ON n.id_etudiant = e.id_etudiant
    JOIN classe c ON e.id_classe = c.id_classe
    WHERE n.date_evaluation IS NOT NULL AND n.type_evaluation IS NOT NULL AND n.valeur IS NOT NULL
)
SELECT concat_ws(',',
           CASE WHEN grouping(annee_rentree) = 0 THEN 'annee_rentree' END,
           CASE WHEN grouping(niveau) = 0 THEN 'niveau' END,
           CASE WHEN grouping(filiere) = 0 THEN 'filiere' END,
           CASE WHEN grouping(id_matiere) = 0 THEN 'id_matiere' END) AS axes,
       annee_rentree, niveau, filiere, id_matiere,
       count(*) AS nb_notes,
       count(DISTINCT id_etudiant) AS nb_etudiants,
       CAST(sign(sum(centiemes)) * ((2 * abs(sum(centiemes)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS moyenne,
       CAST((2 * 10000 * count(*) FILTER (WHERE valeur >= 10) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS taux_reussite_pct
FROM graded
GROUP BY CUBE (annee_rentree, niveau, filiere, id_matiere)
HAVING count(*) > 0
