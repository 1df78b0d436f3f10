-- Feed events received more than one day after entry, with whole days of delay.
SELECT id_evenement, id_note, saisi_le, recu_le,
       CAST(floor((epoch_us(recu_le) - epoch_us(saisi_le)) / 86400000000) AS INTEGER) AS retard_jours
FROM (SELECT DISTINCT * FROM saisie_note)
WHERE epoch_us(recu_le) - epoch_us(saisi_le) > 86400000000
