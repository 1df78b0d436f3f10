-- Raw grades whose subject and teacher ids fit a 32-bit integer.
SELECT id_note, type_evaluation, date_evaluation, valeur, id_etudiant,
       CAST(id_matiere AS INTEGER) AS id_matiere, CAST(id_professeur AS INTEGER) AS id_professeur
FROM note
WHERE (id_matiere IS NULL OR id_matiere BETWEEN -2147483648 AND 2147483647)
  AND (id_professeur IS NULL OR id_professeur BETWEEN -2147483648 AND 2147483647)
