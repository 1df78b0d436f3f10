-- Largest distance between the distributions of a month's new grades and of all earlier ones.
WITH grades AS (
    SELECT mois, id_matiere, valeur FROM (
        SELECT DISTINCT id_evenement, CAST(date_trunc('month', recu_le) AS DATE) AS mois, id_matiere, valeur
        FROM saisie_note WHERE upper(trim(operation)) IN ('INSERT', 'UPDATE'))
    UNION ALL
    SELECT DATE '0001-01-01', id_matiere, valeur FROM (SELECT DISTINCT * FROM note)
),
counts AS (
    SELECT id_matiere, mois, valeur, count(*) AS n FROM grades
    WHERE valeur IS NOT NULL AND id_matiere IS NOT NULL GROUP BY ALL
),
months AS (SELECT DISTINCT id_matiere, mois FROM counts WHERE mois > DATE '0001-01-01'),
cells AS (
    SELECT s.id_matiere, s.mois, c.valeur,
           sum(CASE WHEN c.mois = s.mois THEN n ELSE 0 END) AS now,
           sum(CASE WHEN c.mois < s.mois THEN n ELSE 0 END) AS before
    FROM months s JOIN counts c ON c.id_matiere = s.id_matiere GROUP BY ALL
),
running AS (
    SELECT *, sum(now) OVER upto AS now_upto, sum(before) OVER upto AS before_upto,
           sum(now) OVER whole AS nb_nouvelles, sum(before) OVER whole AS nb_anciennes
    FROM cells
    WINDOW upto AS (PARTITION BY id_matiere, mois ORDER BY valeur), whole AS (PARTITION BY id_matiere, mois)
),
apart AS (
    SELECT mois, id_matiere, CAST(max(nb_nouvelles) AS BIGINT) AS nb_nouvelles, CAST(max(nb_anciennes) AS BIGINT) AS nb_anciennes,
           max(abs(CAST(now_upto AS DOUBLE) / nb_nouvelles - CAST(before_upto AS DOUBLE) / nb_anciennes)) AS ecart
    FROM running WHERE nb_anciennes > 0 GROUP BY ALL
)
SELECT *, CASE WHEN ecart > 1.95 * sqrt(1.0 / nb_nouvelles + 1.0 / nb_anciennes) THEN 'ANOMALIE' ELSE 'OK' END AS statut FROM apart
