-- Moves into and out of each class between consecutive periods.
WITH enrolments AS (SELECT DISTINCT * FROM inscription),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id_etudiant, debut
                                     ORDER BY saisi_le DESC, id_inscription DESC) AS rn
        FROM enrolments)
    WHERE rn = 1
),
history AS (
    SELECT id_etudiant,
           debut,
           lead(debut) OVER (PARTITION BY id_etudiant ORDER BY debut) - 1 AS fin,
           id_classe,
           lead(debut) OVER (PARTITION BY id_etudiant ORDER BY debut) IS NULL AS est_courant
    FROM kept
),
moves AS (
    SELECT lag(id_classe) OVER (PARTITION BY id_etudiant ORDER BY debut) AS c_from, id_classe AS c_to
    FROM history
),
real_moves AS (SELECT * FROM moves WHERE c_from IS NOT NULL AND c_to IS NOT NULL AND c_from <> c_to),
sides AS (SELECT c_to AS id_classe, 1 AS a, 0 AS d FROM real_moves
          UNION ALL SELECT c_from, 0, 1 FROM real_moves)
SELECT id_classe, CAST(sum(a) AS BIGINT) AS nb_arrivees, CAST(sum(d) AS BIGINT) AS nb_departs
FROM sides GROUP BY id_classe
