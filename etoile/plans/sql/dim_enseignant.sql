-- Teacher dimension keyed by the source id.
SELECT id_professeur AS id_DimEnseignant, id_professeur AS id_enseignant, nom, prenom, specialite
FROM professeur
