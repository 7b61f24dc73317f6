-- All-time national-team matches and goals per player.
SELECT player_id,
       CAST(coalesce(sum(matches), 0) AS BIGINT) AS national_matches_total,
       CAST(coalesce(sum(goals), 0) AS BIGINT) AS national_goals_total
FROM player_national_performances
GROUP BY 1
