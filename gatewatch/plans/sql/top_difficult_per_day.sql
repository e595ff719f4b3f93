-- Each date's five best-ranked Difficult flights.
-- uses: saved_model_scoring_run
SELECT flight_row, strftime(dep_date + to_hours(dep_hour), '%Y-%m-%d %H:%M') AS dep_time,
       flight_number,
       scheduled_departure_station_code || '->' || scheduled_arrival_station_code AS dep_to_arr,
       risk_score, risk_z, daily_rank, sched_turn_slack, transfer_bag_ratio, load_factor, ssr_rate
FROM saved_model_scoring_run
WHERE daily_class = 'Difficult'
QUALIFY row_number() OVER (PARTITION BY dep_date ORDER BY daily_rank) <= 5
