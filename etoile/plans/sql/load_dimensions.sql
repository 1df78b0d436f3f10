-- Extracted and stored row counts of the six dimensions.
WITH dim_temps AS (
    SELECT CAST(row_number() OVER (ORDER BY date_evaluation ASC NULLS LAST) AS INTEGER) AS id_DimTemps,
           date_evaluation
    FROM (SELECT DISTINCT date_evaluation FROM note)
),
dim_type_evaluation AS (
    SELECT CAST(row_number() OVER (ORDER BY type_evaluation ASC NULLS LAST) AS INTEGER) AS id_DimTypeEvaluation,
           type_evaluation
    FROM (SELECT DISTINCT type_evaluation FROM note)
),
counts AS (SELECT 'dim_etudiant' AS table_cible, count(*) AS n FROM etudiant
UNION ALL SELECT 'dim_enseignant', count(*) FROM professeur
UNION ALL SELECT 'dim_classe', count(*) FROM classe
UNION ALL SELECT 'dim_matiere', count(*) FROM matiere
UNION ALL SELECT 'dim_temps', count(*) FROM dim_temps
UNION ALL SELECT 'dim_type_evaluation', count(*) FROM dim_type_evaluation)
SELECT table_cible, n AS nb_extraites, n AS nb_stockees FROM counts
