-- An export that is read back equals the mart.
SELECT * FROM cdm_disciplines
