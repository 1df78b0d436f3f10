-- Raw grades with identical repeated rows kept once.
SELECT DISTINCT * FROM note
