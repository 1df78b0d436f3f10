-- Each fact row with the attributes of its date, type, student, subject and class.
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
SELECT f.id_fait, f.note, t.date_evaluation,
       CAST(year(t.date_evaluation) AS INTEGER) AS annee,
       CASE WHEN month(t.date_evaluation) <= 6 THEN 1 ELSE 2 END AS semestre,
       ty.type_evaluation, e.id_etudiant, e.nom, e.prenom,
       f.id_DimMatiere_FK AS id_matiere, m.libelle, f.credit,
       f.id_DimClasse_FK AS id_classe, c.niveau, c.filiere
FROM fait_notes f
JOIN dim_temps t ON f.id_DimTemps_Fk = t.id_DimTemps
JOIN dim_type_evaluation ty ON f.id_DimTypeEvaluation_FK = ty.id_DimTypeEvaluation
JOIN etudiant e ON f.id_DimEtudiant_FK = e.id_etudiant
JOIN matiere m ON f.id_DimMatiere_FK = m.id_matiere
JOIN classe c ON f.id_DimClasse_FK = c.id_classe
