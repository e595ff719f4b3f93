-- Tight turns that claim positive slack.
SELECT export_name, count(*) FILTER (tight) AS tight_turns,
       count(*) FILTER (tight AND NOT isnan(sched_turn_slack) AND sched_turn_slack > 1e-6)
           AS slack_violations,
       slack_violations = 0 AS passed
FROM (SELECT *, NOT isnan(turn_sched) AND NOT isnan(turn_min) AND turn_sched <= turn_min AS tight
      FROM score_exports)
GROUP BY export_name
