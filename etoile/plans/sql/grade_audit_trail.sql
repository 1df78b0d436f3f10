-- Each valid event of the feed with the grade just before and just after it.
WITH events AS (
    SELECT DISTINCT id_evenement, id_note, saisi_le, upper(trim(operation, e' \t\n\r\f\v')) AS operation, valeur
    FROM saisie_note
),
chained AS (
    SELECT *, CASE WHEN operation <> 'DELETE' THEN valeur END AS valeur_apres,
           row_number() OVER (PARTITION BY id_note ORDER BY saisi_le, id_evenement) AS place
    FROM events WHERE operation IN ('INSERT', 'UPDATE', 'DELETE')
),
compared AS (
    SELECT e.*, CASE WHEN e.place = 1 THEN n.valeur ELSE p.valeur_apres END AS valeur_avant
    FROM chained e
    LEFT JOIN chained p ON p.id_note = e.id_note AND p.place = e.place - 1
    LEFT JOIN (SELECT DISTINCT id_note, valeur FROM note) n ON n.id_note = e.id_note
)
SELECT id_evenement, id_note, saisi_le, operation, valeur_avant, valeur_apres,
       CASE WHEN valeur_avant < 10 AND valeur_apres >= 10 THEN 'reussite'
            WHEN valeur_avant >= 10 AND valeur_apres < 10 THEN 'echec' END AS bascule
FROM compared
