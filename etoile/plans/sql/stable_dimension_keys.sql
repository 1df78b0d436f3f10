-- Keys of dates, types and students in the order of their first load, then of their values.
WITH entered AS (
    SELECT *, CAST(date_trunc('month', recu_le) AS DATE) AS mois FROM saisie_note WHERE upper(trim(operation)) IN ('INSERT', 'UPDATE')
),
loaded AS (
    SELECT 'dim_temps' AS dimension, CAST(date_evaluation AS VARCHAR) AS valeur, DATE '0001-01-01' AS mois FROM note
    UNION ALL SELECT 'dim_temps', CAST(date_evaluation AS VARCHAR), mois FROM entered
    UNION ALL SELECT 'dim_type_evaluation', type_evaluation, DATE '0001-01-01' FROM note
    UNION ALL SELECT 'dim_type_evaluation', type_evaluation, mois FROM entered
    UNION ALL SELECT 'dim_etudiant', id_etudiant, DATE '0001-01-01' FROM etudiant
              WHERE id_etudiant NOT IN (SELECT id_etudiant FROM inscription)
    UNION ALL SELECT 'dim_etudiant', id_etudiant, CAST(date_trunc('month', saisi_le) AS DATE) FROM inscription
),
firsts AS (SELECT dimension, valeur, min(mois) AS mois FROM loaded GROUP BY dimension, valeur)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY mois, valeur NULLS LAST) AS cle, valeur,
       nullif(mois, DATE '0001-01-01') AS mois
FROM firsts
