-- Per-class indicators over graded facts.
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
)
SELECT id_DimClasse_FK,
       count(*) AS nb_notes,
       CAST(sign(sum(CAST(round(note * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(note * 100) AS BIGINT))) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS moyenne,
       min(note) AS note_min,
       max(note) AS note_max,
       count(*) FILTER (WHERE note >= 10) AS nb_reussites,
       CAST((2 * 10000 * count(*) FILTER (WHERE note >= 10) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS taux_reussite_pct
FROM fait_notes
WHERE note IS NOT NULL
GROUP BY id_DimClasse_FK
