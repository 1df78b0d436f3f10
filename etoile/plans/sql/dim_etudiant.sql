-- Student dimension: gap-free key in binary student-id order.
SELECT row_number() OVER (ORDER BY id_etudiant) AS id_DimEtudiant,
       id_etudiant, nom, prenom, date_naissance, sexe
FROM etudiant
