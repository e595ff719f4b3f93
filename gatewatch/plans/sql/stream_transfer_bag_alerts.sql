-- Flight keys on which more than 30% of the bags are transfers.
-- uses: bag_totals
SELECT *, least(bags_transfer / bags_total, 1) AS transfer_bag_ratio
FROM (SELECT * REPLACE (round_even(bags_total, 0)::BIGINT AS bags_total,
                        round_even(bags_transfer, 0)::BIGINT AS bags_transfer)
      FROM bag_totals)
WHERE bags_total != 0 AND bags_transfer / bags_total > 0.3
