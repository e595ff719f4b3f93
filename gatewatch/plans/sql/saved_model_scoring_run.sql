-- The export's rows: identified flights with score, daily z-score and rank, and class.
-- uses: scored_features
WITH identified AS (
    SELECT flight_row, company_id, flight_number,
           scheduled_departure_station_code, scheduled_arrival_station_code,
           dep_date, dep_hour, dow, turn_sched, turn_min, sched_turn_slack, transfer_bag_ratio,
           load_factor, ssr_rate, pct_children, pct_basic_econ, stroller_rate,
           dep_delay_min, is_high_delay, is_international, risk_score
    FROM scored_features WHERE COLUMNS(*) IS NOT NULL
),
cuts AS (
    SELECT [scores[p // 10 + 1] + (scores[(p + 9) // 10 + 1] - scores[p // 10 + 1]) * (p % 10 / 10)
            FOR p IN [2 * last, 7 * last]] AS cut
    FROM (SELECT list_sort(list(risk_score)) AS scores, count(*) - 1 AS last FROM identified)
)
SELECT identified.*,
       if(min(risk_score) OVER day = max(risk_score) OVER day, 0,
          (risk_score - avg(risk_score) OVER day) / stddev_samp(risk_score) OVER day) AS risk_z,
       row_number() OVER (day ORDER BY risk_score DESC, sched_turn_slack, transfer_bag_ratio DESC,
                                       company_id, flight_number, flight_row) AS daily_rank,
       CASE WHEN cut[1] < cut[2] AND risk_score <= cut[1] THEN 'Difficult'
            WHEN cut[1] < cut[2] AND risk_score > cut[2] THEN 'Easy'
            ELSE 'Medium' END AS daily_class
FROM identified, cuts
WINDOW day AS (PARTITION BY dep_date)
