SELECT claim_seq, strftime(p_date, '%Y-%m-%d') AS iso_text, strftime(p_date, '%Y-%m-%d 00:00:00') AS stamp_text FROM parsed
