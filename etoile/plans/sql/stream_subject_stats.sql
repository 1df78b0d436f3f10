-- Count, mean and passes of entered grade values per subject id.
SELECT id_matiere, count(*) AS nb_saisies,
       CAST(sign(sum(CAST(round(valeur * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(valeur * 100) AS BIGINT))) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS moyenne,
       count(*) FILTER (WHERE valeur >= 10) AS nb_reussites
FROM (SELECT DISTINCT * FROM saisie_note)
WHERE upper(trim(operation)) IN ('INSERT', 'UPDATE') AND valeur IS NOT NULL
GROUP BY id_matiere
