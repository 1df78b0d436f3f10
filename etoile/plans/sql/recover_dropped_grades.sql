-- Grades that the fact gains when student ids are compared without case and outer white space.
WITH students AS (
    SELECT *, lower(regexp_replace(id_etudiant, '^[\s\x0b\x{00A0}]+|[\s\x0b\x{00A0}]+$', '', 'g')) AS clean FROM etudiant
),
lone AS (
    SELECT * FROM students WHERE clean IN (SELECT clean FROM students GROUP BY clean HAVING count(*) = 1)
)
SELECT g.id_note AS id_fait, g.id_etudiant AS id_etudiant_brut, e.id_etudiant AS id_DimEtudiant_FK,
       m.id_matiere AS id_DimMatiere_FK, e.id_classe AS id_DimClasse_FK, g.valeur AS note
FROM (SELECT DISTINCT * FROM note) g
JOIN lone e ON lower(regexp_replace(g.id_etudiant, '^[\s\x0b\x{00A0}]+|[\s\x0b\x{00A0}]+$', '', 'g')) = e.clean
JOIN matiere m ON g.id_matiere = m.id_matiere
JOIN classe c ON e.id_classe = c.id_classe
WHERE g.date_evaluation IS NOT NULL AND g.type_evaluation IS NOT NULL
  AND g.id_etudiant NOT IN (SELECT id_etudiant FROM etudiant)
