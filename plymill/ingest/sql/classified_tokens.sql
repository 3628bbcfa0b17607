WITH tokens AS $explode_moves SELECT * FROM $token_codes
