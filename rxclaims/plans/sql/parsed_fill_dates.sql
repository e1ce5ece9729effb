SELECT claim_seq, p_date AS fillDate FROM parsed
