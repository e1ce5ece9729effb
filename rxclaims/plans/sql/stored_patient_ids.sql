SELECT r.claim_seq, c.patient_id FROM raw r LEFT JOIN member_crosswalk c ON r.mbr01_member_number = c.member_number
