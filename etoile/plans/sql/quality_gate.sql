-- Gate decision at the default threshold of 0.20.
WITH r AS (
    SELECT CAST((2 * 10000 * count(*) FILTER (WHERE valeur IS NULL) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS rate
    FROM (SELECT DISTINCT * FROM note)
)
SELECT CASE WHEN rate <= 0.2 THEN 'OK' ELSE 'ANOMALIE' END AS statut, rate <= 0.2 AS autorise FROM r
