SELECT claim_seq FROM parsed WHERE NOT m_member AND NOT m_product AND p_date IS NOT NULL
