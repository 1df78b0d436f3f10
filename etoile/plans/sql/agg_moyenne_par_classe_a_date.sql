-- Per-class indicators by the class held on the assessment date.
WITH grades AS (SELECT DISTINCT * FROM note),
dim_temps AS (
    SELECT CAST(row_number() OVER (ORDER BY date_evaluation ASC NULLS LAST) AS INTEGER) AS id_DimTemps,
           date_evaluation
    FROM (SELECT DISTINCT date_evaluation FROM note)
),
fait_notes AS (
    SELECT g.id_note AS id_fait, g.valeur AS note, t.date_evaluation, e.id_etudiant AS id_DimEtudiant_FK
    FROM grades g
    JOIN dim_temps t ON g.date_evaluation = t.date_evaluation
    JOIN matiere m ON g.id_matiere = m.id_matiere
    JOIN etudiant e ON g.id_etudiant = e.id_etudiant
    JOIN classe c ON e.id_classe = c.id_classe
    WHERE g.type_evaluation IS NOT NULL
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
    SELECT id_etudiant, debut,
           lead(debut) OVER (PARTITION BY id_etudiant ORDER BY debut) - 1 AS fin,
           id_classe
    FROM kept
),
dated AS (
    SELECT f.note, h.id_classe AS id_classe_a_date
    FROM fait_notes f
    LEFT JOIN history h ON h.id_etudiant = f.id_DimEtudiant_FK AND h.debut <= f.date_evaluation
         AND (h.fin IS NULL OR h.fin >= f.date_evaluation)
)
SELECT id_classe_a_date, count(*) AS nb_notes,
       CAST(sign(sum(CAST(round(note * 100) AS BIGINT)))
            * ((2 * abs(sum(CAST(round(note * 100) AS BIGINT))) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS moyenne,
       min(note) AS note_min,
       max(note) AS note_max,
       count(*) FILTER (WHERE note >= 10) AS nb_reussites,
       CAST((2 * 10000 * count(*) FILTER (WHERE note >= 10) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS taux_reussite_pct
FROM dated
WHERE note IS NOT NULL
GROUP BY id_classe_a_date
