-- The flights that need at least one action.
-- uses: feature_table, daily_ranks, daily_risk_bands
SELECT flight_row, company_id, flight_number,
       scheduled_departure_station_code, scheduled_arrival_station_code,
       f.dep_date, daily_rank, daily_class,
       f.sched_turn_slack < 15 AS pad_turn,
       ssr_rate > 0.15 AS gate_support,
       daily_class = 'Difficult' AND f.transfer_bag_ratio > 0.3 AS bag_runners
FROM feature_table f JOIN daily_ranks USING (flight_row) JOIN daily_risk_bands USING (flight_row)
WHERE pad_turn OR gate_support OR bag_runners
