-- Per-subject indicators at the end of each month, from the grade entries received by then.
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', recu_le) AS DATE) AS mois FROM saisie_note),
decided AS (
    SELECT * FROM (
        SELECT m.mois, s.*, upper(trim(operation)) AS op,
               row_number() OVER (PARTITION BY m.mois, id_note ORDER BY saisi_le DESC, id_evenement DESC) AS rn
        FROM months m JOIN (SELECT DISTINCT * FROM saisie_note) s ON CAST(date_trunc('month', s.recu_le) AS DATE) <= m.mois
        WHERE upper(trim(operation)) IN ('INSERT', 'UPDATE', 'DELETE'))
    WHERE rn = 1
),
merged AS (
    SELECT m.mois, n.type_evaluation, n.date_evaluation, n.valeur, n.id_etudiant, n.id_matiere
    FROM months m CROSS JOIN (SELECT DISTINCT * FROM note) n
    LEFT JOIN decided d ON d.mois = m.mois AND d.id_note = n.id_note
    WHERE d.id_note IS NULL
    UNION ALL
    SELECT mois, type_evaluation, date_evaluation, valeur, id_etudiant, id_matiere FROM decided WHERE op <> 'DELETE'
),
grades AS (
    SELECT g.mois, g.id_matiere, g.valeur AS note, CAST(round(g.valeur * 100) AS BIGINT) AS cents
    FROM merged g
    JOIN matiere m ON g.id_matiere = m.id_matiere
    JOIN etudiant e ON g.id_etudiant = e.id_etudiant
    JOIN classe c ON e.id_classe = c.id_classe
    WHERE g.date_evaluation IS NOT NULL AND g.type_evaluation IS NOT NULL AND g.valeur IS NOT NULL
),
sums AS (
    SELECT mois, id_matiere, count(*) AS n, sum(cents) AS s, min(note) AS low, max(note) AS high,
           count(*) FILTER (WHERE note >= 10) AS p
    FROM grades GROUP BY ALL
)
SELECT mois, id_matiere AS id_DimMatiere_FK, n AS nb_notes,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS moyenne,
       low AS note_min, high AS note_max, p AS nb_reussites,
       CAST((2 * 10000 * p + n) // (2 * n) AS DOUBLE) / 100 AS taux_reussite_pct
FROM sums
