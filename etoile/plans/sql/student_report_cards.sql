-- Yearly report cards: mean, rank within the class, and a line per subject beside the class mean.
WITH 
fait AS (
    SELECT g.id_note AS id_fait, g.valeur AS note, g.date_evaluation, g.id_etudiant,
           m.id_matiere, e.id_classe
    FROM (SELECT DISTINCT * FROM note) g
    JOIN matiere m ON g.id_matiere = m.id_matiere
    JOIN etudiant e ON g.id_etudiant = e.id_etudiant
    JOIN classe c ON e.id_classe = c.id_classe
    WHERE g.date_evaluation IS NOT NULL AND g.type_evaluation IS NOT NULL
)
, grades AS (
    SELECT id_etudiant, id_classe, id_matiere, CAST(round(note * 100) AS BIGINT) AS cents,
           CAST(year(date_evaluation) - CASE WHEN month(date_evaluation) >= 9 THEN 0 ELSE 1 END AS INTEGER) AS annee
    FROM fait WHERE note IS NOT NULL
),
classes AS (
    SELECT id_classe, annee, id_matiere, sum(cents) AS s, count(*) AS n FROM grades GROUP BY ALL
),
lignes AS (
    SELECT id_etudiant, id_classe, annee, id_matiere, sum(cents) AS s, count(*) AS n FROM grades GROUP BY ALL
),
cartes AS (
    SELECT l.id_etudiant, l.annee, l.id_classe, sum(l.s) AS s, sum(l.n) AS n,
           string_agg(concat_ws('|', l.id_matiere, m.libelle, l.n,
                                sign(l.s) * ((2 * abs(l.s) + l.n) // (2 * l.n)),
                                sign(k.s) * ((2 * abs(k.s) + k.n) // (2 * k.n))), ';' ORDER BY l.id_matiere) AS matieres
    FROM lignes l
    JOIN classes k ON k.id_classe = l.id_classe AND k.annee = l.annee AND k.id_matiere = l.id_matiere
    JOIN matiere m ON m.id_matiere = l.id_matiere
    GROUP BY l.id_etudiant, l.annee, l.id_classe
)
SELECT id_etudiant AS id_DimEtudiant_FK, annee AS annee_rentree, id_classe AS id_DimClasse_FK,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS moyenne,
       CAST(rank() OVER (PARTITION BY id_classe, annee ORDER BY CAST(s AS DOUBLE) / n DESC) AS INTEGER) AS rang,
       -- Subjects as text: id, label, grades, mean and class mean in hundredths.
       matieres
FROM cartes
