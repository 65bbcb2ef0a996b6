SELECT * FROM stg_observations
