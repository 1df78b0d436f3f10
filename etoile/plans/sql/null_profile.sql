-- Missing values of the six dimension tables, per column with NULLs.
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
cols AS (
    SELECT 'dim_etudiant' AS table_cible, 'id_etudiant' AS colonne, count(*) FILTER (WHERE id_etudiant IS NULL) AS nb_null, count(*) AS nb_lignes FROM etudiant
    UNION ALL SELECT 'dim_etudiant', 'nom', count(*) FILTER (WHERE nom IS NULL), count(*) FROM etudiant
    UNION ALL SELECT 'dim_etudiant', 'prenom', count(*) FILTER (WHERE prenom IS NULL), count(*) FROM etudiant
    UNION ALL SELECT 'dim_etudiant', 'date_naissance', count(*) FILTER (WHERE date_naissance IS NULL), count(*) FROM etudiant
    UNION ALL SELECT 'dim_etudiant', 'sexe', count(*) FILTER (WHERE sexe IS NULL), count(*) FROM etudiant
    UNION ALL SELECT 'dim_enseignant', 'id_DimEnseignant', count(*) FILTER (WHERE id_professeur IS NULL), count(*) FROM professeur
    UNION ALL SELECT 'dim_enseignant', 'id_enseignant', count(*) FILTER (WHERE id_professeur IS NULL), count(*) FROM professeur
    UNION ALL SELECT 'dim_enseignant', 'nom', count(*) FILTER (WHERE nom IS NULL), count(*) FROM professeur
    UNION ALL SELECT 'dim_enseignant', 'prenom', count(*) FILTER (WHERE prenom IS NULL), count(*) FROM professeur
    UNION ALL SELECT 'dim_enseignant', 'specialite', count(*) FILTER (WHERE specialite IS NULL), count(*) FROM professeur
    UNION ALL SELECT 'dim_classe', 'id_DimClasse', count(*) FILTER (WHERE id_classe IS NULL), count(*) FROM classe
    UNION ALL SELECT 'dim_classe', 'id_classe', count(*) FILTER (WHERE id_classe IS NULL), count(*) FROM classe
    UNION ALL SELECT 'dim_classe', 'niveau', count(*) FILTER (WHERE niveau IS NULL), count(*) FROM classe
    UNION ALL SELECT 'dim_classe', 'filiere', count(*) FILTER (WHERE filiere IS NULL), count(*) FROM classe
    UNION ALL SELECT 'dim_matiere', 'id_DimMatiere', count(*) FILTER (WHERE id_matiere IS NULL), count(*) FROM matiere
    UNION ALL SELECT 'dim_matiere', 'id_matiere', count(*) FILTER (WHERE id_matiere IS NULL), count(*) FROM matiere
    UNION ALL SELECT 'dim_matiere', 'libelle', count(*) FILTER (WHERE libelle IS NULL), count(*) FROM matiere
    UNION ALL SELECT 'dim_matiere', 'credit', count(*) FILTER (WHERE coefficient IS NULL), count(*) FROM matiere
    UNION ALL SELECT 'dim_temps', 'date_evaluation', count(*) FILTER (WHERE date_evaluation IS NULL), count(*) FROM dim_temps
    UNION ALL SELECT 'dim_temps', 'annee', count(*) FILTER (WHERE date_evaluation IS NULL), count(*) FROM dim_temps
    UNION ALL SELECT 'dim_temps', 'mois', count(*) FILTER (WHERE date_evaluation IS NULL), count(*) FROM dim_temps
    UNION ALL SELECT 'dim_type_evaluation', 'type_evaluation', count(*) FILTER (WHERE type_evaluation IS NULL), count(*) FROM dim_type_evaluation
)
SELECT table_cible, colonne, nb_null, nb_lignes,
       CAST((2 * 1000 * nb_null + nb_lignes) // (2 * nb_lignes) AS DOUBLE) / 10 AS pct_null
FROM cols WHERE nb_null > 0
