SELECT * FROM stg_conditions
