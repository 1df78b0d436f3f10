-- Time dimension: observed dates keyed in date order, NULL last.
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
SELECT id_DimTemps, date_evaluation,
       CAST(year(date_evaluation) AS INTEGER) AS annee,
       CAST(month(date_evaluation) AS INTEGER) AS mois,
       CASE WHEN month(date_evaluation) <= 6 THEN 1 ELSE 2 END AS semestre
FROM dim_temps
