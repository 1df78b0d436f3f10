-- Subjects, classes reached and graded facts per teacher.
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
teaches AS (SELECT DISTINCT id_professeur, id_matiere FROM enseigner),
subjects AS (SELECT id_professeur, count(*) AS n FROM teaches GROUP BY 1),
reached AS (SELECT id_professeur, count(DISTINCT c.id_classe) AS n
            FROM teaches t JOIN concerner c ON t.id_matiere = c.id_matiere GROUP BY 1),
per_subject AS (SELECT id_DimMatiere_FK AS id_matiere, count(*) AS n FROM fait_notes WHERE note IS NOT NULL GROUP BY 1),
load AS (SELECT t.id_professeur, sum(p.n) AS n FROM teaches t JOIN per_subject p ON t.id_matiere = p.id_matiere GROUP BY 1)
SELECT p.id_professeur, p.nom, p.prenom,
       CAST(coalesce(s.n, 0) AS BIGINT) AS nb_matieres,
       CAST(coalesce(r.n, 0) AS BIGINT) AS nb_classes,
       CAST(coalesce(l.n, 0) AS BIGINT) AS nb_notes
FROM professeur p
LEFT JOIN subjects s ON p.id_professeur = s.id_professeur
LEFT JOIN reached r ON p.id_professeur = r.id_professeur
LEFT JOIN load l ON p.id_professeur = l.id_professeur
