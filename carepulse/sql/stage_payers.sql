SELECT * FROM stg_payers
