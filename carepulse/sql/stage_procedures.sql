SELECT * FROM stg_procedures
