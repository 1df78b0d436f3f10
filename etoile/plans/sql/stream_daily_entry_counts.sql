-- Events per UTC entry day, received within seven days of entry.
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(saisi_le) / 86400000000) AS INTEGER) AS jour,
       count(*) AS nb_evenements,
       count(*) FILTER (WHERE upper(trim(operation)) = 'INSERT') AS nb_insert,
       count(*) FILTER (WHERE upper(trim(operation)) = 'UPDATE') AS nb_update,
       count(*) FILTER (WHERE upper(trim(operation)) = 'DELETE') AS nb_delete
FROM (SELECT DISTINCT * FROM saisie_note)
WHERE epoch_us(recu_le) - epoch_us(saisi_le) <= 7 * 86400000000
GROUP BY 1
