-- Assessment-type dimension: observed spellings keyed in binary order, NULL last.
WITH dim_temps AS (
    SELECT CAST(row_number() OVER (ORDER BY date_evaluation ASC NULLS LAST) AS INTEGER) AS id_DimTemps,
           date_evaluation
    FROM (SELECT DISTINCT date_evaluation FROM note)
),
dim_type_evaluation AS (
    SELECT CAST(row_number() OVER (ORDER BY type_evaluation ASC NULLS LAST) AS INTEGER) AS id_DimTypeEvaluation,
           type_evaluation
    FROM (SELECT DISTINCT type_evaluation FROM note)
)
SELECT id_DimTypeEvaluation, type_evaluation FROM dim_type_evaluation
