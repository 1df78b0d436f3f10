-- Every raw grade row, repeats included.
SELECT * FROM note
