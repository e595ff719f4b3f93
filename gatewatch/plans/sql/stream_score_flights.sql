-- Every flight's score, beside the features that weigh most in it.
-- uses: scored_features
SELECT flight_row, company_id, flight_number, dep_date, sched_turn_slack, transfer_bag_ratio,
       load_factor, ssr_rate, risk_score
FROM scored_features
