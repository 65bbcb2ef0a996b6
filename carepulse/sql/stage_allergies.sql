SELECT * FROM stg_allergies
