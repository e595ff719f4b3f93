-- Each score in standard deviations from the mean of its date.
-- uses: predict_probability
SELECT *,
       if(min(risk_score) OVER day = max(risk_score) OVER day, 0,
          (risk_score - avg(risk_score) OVER day) / stddev_samp(risk_score) OVER day) AS risk_z,
       if(min(risk_score) OVER day = max(risk_score) OVER day, 0,
          (risk_score - avg(risk_score) OVER day) / stddev_pop(risk_score) OVER day)
           AS risk_z_population
FROM predict_probability
WINDOW day AS (PARTITION BY dep_date)
