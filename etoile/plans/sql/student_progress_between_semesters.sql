-- Change of mean from the first to the second half of each year.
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
semester_means AS (
    SELECT f.id_DimEtudiant_FK,
           CAST(year(t.date_evaluation) AS INTEGER) AS annee,
           CASE WHEN month(t.date_evaluation) <= 6 THEN 1 ELSE 2 END AS semestre,
           count(*) AS nb_notes,
           CAST(sign(sum(CAST(round(f.note * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(f.note * 100) AS BIGINT))) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS moyenne
    FROM fait_notes f JOIN dim_temps t ON f.id_DimTemps_Fk = t.id_DimTemps
    WHERE f.note IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT s1.id_DimEtudiant_FK, s1.annee, s1.moyenne AS moyenne_s1, s2.moyenne AS moyenne_s2,
       CAST(CAST(round(s2.moyenne * 100) AS BIGINT) - CAST(round(s1.moyenne * 100) AS BIGINT) AS DOUBLE) / 100 AS progression
FROM semester_means s1
JOIN semester_means s2 ON s1.id_DimEtudiant_FK = s2.id_DimEtudiant_FK AND s1.annee = s2.annee
WHERE s1.semestre = 1 AND s2.semestre = 2
