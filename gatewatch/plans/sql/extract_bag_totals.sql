-- All bags and transfer bags per delivery and flight key.
-- uses: extract_fields
SELECT delivery, company_id, flight_number, flight_day, sum(bags) AS bags_total,
       sum(coalesce(transfer.amount, 0) * if(
           transfer.source IN ('transfer_indicator', 'is_transfer', 'is_transfer_bag'), bags, 1))
           AS bags_transfer
FROM (SELECT *, coalesce(field['bags_total'].amount, 1) AS bags, field['bags_transfer'] AS transfer
      FROM extract_fields WHERE dataset = 'bag_records' AND flight_day IS NOT NULL)
GROUP BY ALL
