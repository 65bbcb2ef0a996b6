SELECT * FROM stg_payer_transitions
