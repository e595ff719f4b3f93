-- All bags and transfer bags per flight key.
SELECT company_id, flight_number, scheduled_departure_date_local AS flight_day,
       sum(if(isfinite(bag_count), bag_count, 0)) AS bags_total,
       sum(if(isfinite(transfer_bag_count), transfer_bag_count, 0)) AS bags_transfer
FROM bag_records WHERE scheduled_departure_date_local IS NOT NULL GROUP BY ALL
