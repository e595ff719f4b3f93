-- The feature table of every delivery that has flights.
-- uses: extract_flights, extract_passenger_mix, extract_request_counts, extract_bag_totals
WITH listings AS (
    SELECT delivery, field['station_code'].text AS station,
           arg_min(upper(trim(coalesce(field['country'].text, ''), E' \t\r\n')), line_id) AS country
    FROM extract_fields
    WHERE dataset = 'airports'
      AND field['station_code'].source IS NOT NULL AND field['country'].source IS NOT NULL
    GROUP BY ALL
),
counted AS (
    SELECT f.*, coalesce(country NOT IN ('US', 'USA'), false) AS is_international,
           coalesce(p.total_pax, 0) AS total_pax,
           round_even(coalesce(p.basic_economy_pax, 0), 0)::BIGINT AS basic_economy_pax,
           round_even(coalesce(p.is_child_count, 0), 0)::BIGINT AS is_child_count,
           round_even(coalesce(p.lap_child_count, 0), 0)::BIGINT AS lap_child_count,
           round_even(coalesce(p.stroller_users, 0), 0)::BIGINT AS stroller_users,
           coalesce(r.ssr_count, 0) AS ssr_count,
           round_even(coalesce(b.bags_total, 0), 0)::BIGINT AS bags_total,
           round_even(coalesce(b.bags_transfer, 0), 0)::BIGINT AS bags_transfer
    FROM extract_flights f
    LEFT JOIN listings l
      ON l.delivery = f.delivery AND station IS NOT DISTINCT FROM scheduled_arrival_station_code
    LEFT JOIN extract_passenger_mix p
      ON p.delivery = f.delivery AND p.flight_day = f.dep_date
     AND (p.company_id, p.flight_number) IS NOT DISTINCT FROM (f.company_id, f.flight_number)
    LEFT JOIN extract_request_counts r
      ON r.delivery = f.delivery AND r.flight_day = f.dep_date
     AND (r.company_id, r.flight_number) IS NOT DISTINCT FROM (f.company_id, f.flight_number)
    LEFT JOIN extract_bag_totals b
      ON b.delivery = f.delivery AND b.flight_day = f.dep_date
     AND (b.company_id, b.flight_number) IS NOT DISTINCT FROM (f.company_id, f.flight_number)
)
SELECT line_id, delivery, company_id, flight_number,
       scheduled_departure_station_code, scheduled_arrival_station_code,
       dep_date, dep_hour, dow, turn_sched, turn_min, sched_turn_slack,
       total_pax, basic_economy_pax, is_child_count, lap_child_count, stroller_users,
       if(total_seats = 0, 0, least(total_pax / total_seats, 1)) AS load_factor,
       if(total_pax = 0, 0, least(greatest(basic_economy_pax / total_pax, 0), 1)) AS pct_basic_econ,
       if(total_pax = 0, 0, least(greatest(is_child_count / total_pax, 0), 1)) AS pct_children,
       if(total_pax = 0, 0, least(greatest(stroller_users / total_pax, 0), 1)) AS stroller_rate,
       ssr_count, if(total_pax = 0, 0, ssr_count / total_pax) AS ssr_rate,
       bags_total, bags_transfer,
       if(bags_total = 0, 0, least(greatest(bags_transfer / bags_total, 0), 1))
           AS transfer_bag_ratio,
       is_international, dep_delay_min, is_high_delay
FROM counted
