SELECT DISTINCT mbr01_member_number AS member_number FROM flags WHERE NOT m_member
