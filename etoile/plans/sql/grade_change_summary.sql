-- Grades added, changed, deleted and unchanged by the whole feed.
WITH events AS (SELECT DISTINCT * FROM saisie_note),
decided AS (
    SELECT * FROM (
        SELECT *, upper(trim(operation)) AS op,
               row_number() OVER (PARTITION BY id_note ORDER BY saisi_le DESC, id_evenement DESC) AS rn
        FROM events
        WHERE upper(trim(operation)) IN ('INSERT', 'UPDATE', 'DELETE'))
    WHERE rn = 1
),
base AS (SELECT DISTINCT * FROM note),
merged AS (
    SELECT n.* FROM base n
    WHERE NOT EXISTS (SELECT 1 FROM decided d WHERE d.id_note = n.id_note)
    UNION ALL
    SELECT id_note, type_evaluation, date_evaluation, valeur, id_etudiant, id_matiere,
           CAST(NULL AS BIGINT) AS id_professeur
    FROM decided WHERE op <> 'DELETE'
)
SELECT CASE
           WHEN b.id_note IS NULL THEN 'ajoutee'
           WHEN m.id_note IS NULL THEN 'supprimee'
           WHEN b.type_evaluation IS NOT DISTINCT FROM m.type_evaluation
            AND b.date_evaluation IS NOT DISTINCT FROM m.date_evaluation
            AND b.valeur IS NOT DISTINCT FROM m.valeur
            AND b.id_etudiant IS NOT DISTINCT FROM m.id_etudiant
            AND b.id_matiere IS NOT DISTINCT FROM m.id_matiere
            AND b.id_professeur IS NOT DISTINCT FROM m.id_professeur THEN 'inchangee'
           ELSE 'modifiee'
       END AS resultat,
       count(*) AS nb_notes
FROM base b FULL OUTER JOIN merged m ON b.id_note = m.id_note
GROUP BY 1
