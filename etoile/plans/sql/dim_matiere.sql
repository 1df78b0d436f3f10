-- Subject dimension keyed by the source id, credit as stored.
SELECT id_matiere AS id_DimMatiere, id_matiere, libelle, coefficient AS credit FROM matiere
