-- Each feed event once.
SELECT DISTINCT id_evenement, id_note, operation, type_evaluation, date_evaluation, valeur,
       id_etudiant, id_matiere, saisi_le, recu_le
FROM saisie_note
