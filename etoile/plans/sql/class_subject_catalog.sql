-- Scheduled and graded (class, subject) pairs with label and graded count.
WITH grades AS (SELECT DISTINCT * FROM note),
dim_temps AS (
    SELECT CAST(row_number() OVER (ORDER BY date_evaluation ASC NULLS LAST) AS INTEGER) AS id_DimTemps,
           date_evaluation
    FROM (SELECT DISTINCT date_evaluation FROM note)
),
dim_type_evaluation AS (
    SELECT CAST(row_number() OVER (ORDER BY type_evaluation ASC NULLS LAST) AS INTEGER) AS id_DimTypeEvaluation,
           type_evaluation
    FROM (SELECT DISTINCT type_evaluation FROM note)
),
fait_notes AS (
    SELECT g.id_note AS id_fait,
           g.valeur AS note,
           CAST(trunc(m.coefficient) AS INTEGER) AS credit,
           t.id_DimTemps AS id_DimTemps_Fk,
           ty.id_DimTypeEvaluation AS id_DimTypeEvaluation_FK,
           e.id_etudiant AS id_DimEtudiant_FK,
           m.id_matiere AS id_DimMatiere_FK,
           e.id_classe AS id_DimClasse_FK
    FROM grades g
    JOIN dim_temps t ON g.date_evaluation = t.date_evaluation
    JOIN dim_type_evaluation ty ON g.type_evaluation = ty.type_evaluation
    JOIN matiere m ON g.id_matiere = m.id_matiere
    JOIN etudiant e ON g.id_etudiant = e.id_etudiant
    JOIN classe c ON e.id_classe = c.id_classe
),
graded AS (SELECT id_DimClasse_FK AS id_classe, id_DimMatiere_FK AS id_matiere, count(*) AS n
           FROM fait_notes WHERE note IS NOT NULL GROUP BY 1, 2),
scheduled AS (SELECT DISTINCT id_classe, id_matiere FROM concerner),
pairs AS (SELECT id_classe, id_matiere FROM scheduled UNION SELECT id_classe, id_matiere FROM graded)
SELECT p.id_classe, p.id_matiere, m.libelle,
       EXISTS (SELECT 1 FROM scheduled s WHERE s.id_classe = p.id_classe AND s.id_matiere = p.id_matiere) AS prevu,
       CAST(coalesce(g.n, 0) AS BIGINT) AS nb_notes
FROM pairs p
LEFT JOIN matiere m ON p.id_matiere = m.id_matiere
LEFT JOIN graded g ON p.id_classe = g.id_classe AND p.id_matiere = g.id_matiere
