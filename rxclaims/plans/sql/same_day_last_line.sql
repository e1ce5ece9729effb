SELECT a.memberNumber AS member_number, a.ndc9, a.fillDate, a.brandName, a.genericName, a.dosageStrength, a.dosageUnit, a.doseForm, a.route
FROM accepted a JOIN (SELECT memberNumber, ndc9, fillDate, max(claim_seq) AS s FROM accepted GROUP BY ALL) l
  ON a.claim_seq = l.s
