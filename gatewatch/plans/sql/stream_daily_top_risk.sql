-- Each date's five riskiest departures.
-- uses: daily_ranks
SELECT dep_date, daily_rank, flight_row, company_id, flight_number, risk_score
FROM daily_ranks JOIN flights USING (flight_row)
WHERE daily_rank <= 5
