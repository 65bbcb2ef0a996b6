SELECT * FROM stg_organizations
