SELECT r.claim_seq, max(o.claim_seq) AS matched_seq
FROM accepted r LEFT JOIN accepted o
  ON o.memberNumber = r.memberNumber AND o.productId = r.productId AND o.fillDate = r.fillDate
 AND o.quantity = -r.quantity AND o.daysSupply = -r.daysSupply AND o.claim_seq < r.claim_seq
WHERE r.quantity < 0
GROUP BY r.claim_seq
