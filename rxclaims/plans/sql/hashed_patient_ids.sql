SELECT member_number,
    substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-8' || substr(h, 14, 3) || '-8' || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS patientId
FROM (SELECT DISTINCT mbr01_member_number AS member_number, sha256('test:' || mbr01_member_number) AS h FROM flags WHERE NOT m_member)
