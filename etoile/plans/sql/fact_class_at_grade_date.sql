-- Each fact row with the student's class on the assessment date.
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
enrolments AS (SELECT DISTINCT * FROM inscription),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id_etudiant, debut
                                     ORDER BY saisi_le DESC, id_inscription DESC) AS rn
        FROM enrolments)
    WHERE rn = 1
),
history AS (
    SELECT id_etudiant,
           debut,
           lead(debut) OVER (PARTITION BY id_etudiant ORDER BY debut) - 1 AS fin,
           id_classe,
           lead(debut) OVER (PARTITION BY id_etudiant ORDER BY debut) IS NULL AS est_courant
    FROM kept
)
SELECT f.id_fait, f.id_DimEtudiant_FK, t.date_evaluation, f.id_DimClasse_FK AS id_classe_actuelle,
       h.id_classe AS id_classe_a_date
FROM fait_notes f
JOIN dim_temps t ON f.id_DimTemps_Fk = t.id_DimTemps
LEFT JOIN history h ON h.id_etudiant = f.id_DimEtudiant_FK AND h.debut <= t.date_evaluation
     AND (h.fin IS NULL OR h.fin >= t.date_evaluation)
