-- Every flight's risk score.
-- uses: scored_features
SELECT flight_row, dep_date, risk_score FROM scored_features
