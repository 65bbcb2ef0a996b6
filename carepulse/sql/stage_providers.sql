SELECT * FROM stg_providers
