SELECT * FROM stg_medications
