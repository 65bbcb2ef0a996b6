SELECT * FROM stg_encounters
