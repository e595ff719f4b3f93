-- Each published day's class sizes under its own cuts, and its top flight.
-- uses: saved_model_scoring_run
WITH cuts AS (
    SELECT dep_date,
           [scores[p // 10 + 1] + (scores[(p + 9) // 10 + 1] - scores[p // 10 + 1]) * (p % 10 / 10)
            FOR p IN [3 * last, 8 * last]] AS cut
    FROM (SELECT dep_date, list_sort(list(risk_score)) AS scores, count(*) - 1 AS last
          FROM saved_model_scoring_run GROUP BY ALL)
)
SELECT dep_date, count(*) AS row_count,
       count(*) FILTER (cut[1] < cut[2] AND risk_score >= cut[2]) AS difficult_flights,
       count(*) FILTER (cut[1] = cut[2] OR risk_score >= cut[1] AND risk_score < cut[2])
           AS medium_flights,
       count(*) FILTER (cut[1] < cut[2] AND risk_score < cut[1]) AS easy_flights,
       arg_min(company_id, daily_rank) AS top_company_id,
       arg_min(flight_number, daily_rank) AS top_flight_number,
       arg_min(risk_score, daily_rank) AS top_score
FROM saved_model_scoring_run JOIN cuts USING (dep_date)
GROUP BY dep_date
