-- Class dimension keyed by the source id.
SELECT id_classe AS id_DimClasse, id_classe, niveau, filiere FROM classe
