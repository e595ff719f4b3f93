-- Each date's flights from highest to lowest risk.
-- uses: scored_features
SELECT flight_row, dep_date, risk_score, sched_turn_slack, transfer_bag_ratio,
       row_number() OVER (
           PARTITION BY dep_date
           ORDER BY risk_score DESC, sched_turn_slack, transfer_bag_ratio DESC,
                    company_id NULLS LAST, flight_number NULLS LAST, flight_row) AS daily_rank
FROM scored_features
