-- Student-class validity periods.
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
)
SELECT * FROM history
