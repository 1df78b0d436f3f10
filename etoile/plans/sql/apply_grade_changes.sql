-- The grade table with the latest event of each grade applied.
WITH events AS (SELECT DISTINCT * FROM saisie_note),
decided AS (
    SELECT * FROM (
        SELECT *, upper(trim(operation)) AS op,
               row_number() OVER (PARTITION BY id_note ORDER BY saisi_le DESC, id_evenement DESC) AS rn
        FROM events
        WHERE upper(trim(operation)) IN ('INSERT', 'UPDATE', 'DELETE'))
    WHERE rn = 1
),
merged AS (
    SELECT n.* FROM (SELECT DISTINCT * FROM note) n
    WHERE NOT EXISTS (SELECT 1 FROM decided d WHERE d.id_note = n.id_note)
    UNION ALL
    SELECT id_note, type_evaluation, date_evaluation, valeur, id_etudiant, id_matiere,
           CAST(NULL AS BIGINT) AS id_professeur
    FROM decided WHERE op <> 'DELETE'
)
SELECT * FROM merged
