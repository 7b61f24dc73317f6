-- Pearson correlation of every ordered pair of the twelve metrics over pairwise-complete rows.
WITH c AS (
  SELECT 'nb_in_group' AS col_a, 'nb_in_group' AS col_b,
         count(*) FILTER (WHERE nb_in_group IS NOT NULL AND nb_in_group IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_in_group IS NOT NULL AND nb_in_group IS NOT NULL) >= 2
                   AND var_pop(nb_in_group) FILTER (WHERE nb_in_group IS NOT NULL) > 0
                   AND var_pop(nb_in_group) FILTER (WHERE nb_in_group IS NOT NULL) > 0
              THEN corr(nb_in_group, nb_in_group) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_in_group' AS col_a, 'nb_on_pitch' AS col_b,
         count(*) FILTER (WHERE nb_in_group IS NOT NULL AND nb_on_pitch IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_in_group IS NOT NULL AND nb_on_pitch IS NOT NULL) >= 2
                   AND var_pop(nb_in_group) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
                   AND var_pop(nb_on_pitch) FILTER (WHERE nb_in_group IS NOT NULL) > 0
              THEN corr(nb_in_group, nb_on_pitch) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_in_group' AS col_a, 'goals' AS col_b,
         count(*) FILTER (WHERE nb_in_group IS NOT NULL AND goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_in_group IS NOT NULL AND goals IS NOT NULL) >= 2
                   AND var_pop(nb_in_group) FILTER (WHERE goals IS NOT NULL) > 0
                   AND var_pop(goals) FILTER (WHERE nb_in_group IS NOT NULL) > 0
              THEN corr(nb_in_group, goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_in_group' AS col_a, 'assists' AS col_b,
         count(*) FILTER (WHERE nb_in_group IS NOT NULL AND assists IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_in_group IS NOT NULL AND assists IS NOT NULL) >= 2
                   AND var_pop(nb_in_group) FILTER (WHERE assists IS NOT NULL) > 0
                   AND var_pop(assists) FILTER (WHERE nb_in_group IS NOT NULL) > 0
              THEN corr(nb_in_group, assists) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_in_group' AS col_a, 'own_goals' AS col_b,
         count(*) FILTER (WHERE nb_in_group IS NOT NULL AND own_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_in_group IS NOT NULL AND own_goals IS NOT NULL) >= 2
                   AND var_pop(nb_in_group) FILTER (WHERE own_goals IS NOT NULL) > 0
                   AND var_pop(own_goals) FILTER (WHERE nb_in_group IS NOT NULL) > 0
              THEN corr(nb_in_group, own_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_in_group' AS col_a, 'yellow_cards' AS col_b,
         count(*) FILTER (WHERE nb_in_group IS NOT NULL AND yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_in_group IS NOT NULL AND yellow_cards IS NOT NULL) >= 2
                   AND var_pop(nb_in_group) FILTER (WHERE yellow_cards IS NOT NULL) > 0
                   AND var_pop(yellow_cards) FILTER (WHERE nb_in_group IS NOT NULL) > 0
              THEN corr(nb_in_group, yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_in_group' AS col_a, 'second_yellow_cards' AS col_b,
         count(*) FILTER (WHERE nb_in_group IS NOT NULL AND second_yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_in_group IS NOT NULL AND second_yellow_cards IS NOT NULL) >= 2
                   AND var_pop(nb_in_group) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
                   AND var_pop(second_yellow_cards) FILTER (WHERE nb_in_group IS NOT NULL) > 0
              THEN corr(nb_in_group, second_yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_in_group' AS col_a, 'direct_red_cards' AS col_b,
         count(*) FILTER (WHERE nb_in_group IS NOT NULL AND direct_red_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_in_group IS NOT NULL AND direct_red_cards IS NOT NULL) >= 2
                   AND var_pop(nb_in_group) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
                   AND var_pop(direct_red_cards) FILTER (WHERE nb_in_group IS NOT NULL) > 0
              THEN corr(nb_in_group, direct_red_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_in_group' AS col_a, 'penalty_goals' AS col_b,
         count(*) FILTER (WHERE nb_in_group IS NOT NULL AND penalty_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_in_group IS NOT NULL AND penalty_goals IS NOT NULL) >= 2
                   AND var_pop(nb_in_group) FILTER (WHERE penalty_goals IS NOT NULL) > 0
                   AND var_pop(penalty_goals) FILTER (WHERE nb_in_group IS NOT NULL) > 0
              THEN corr(nb_in_group, penalty_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_in_group' AS col_a, 'minutes_played' AS col_b,
         count(*) FILTER (WHERE nb_in_group IS NOT NULL AND minutes_played IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_in_group IS NOT NULL AND minutes_played IS NOT NULL) >= 2
                   AND var_pop(nb_in_group) FILTER (WHERE minutes_played IS NOT NULL) > 0
                   AND var_pop(minutes_played) FILTER (WHERE nb_in_group IS NOT NULL) > 0
              THEN corr(nb_in_group, minutes_played) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_in_group' AS col_a, 'goals_conceded' AS col_b,
         count(*) FILTER (WHERE nb_in_group IS NOT NULL AND goals_conceded IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_in_group IS NOT NULL AND goals_conceded IS NOT NULL) >= 2
                   AND var_pop(nb_in_group) FILTER (WHERE goals_conceded IS NOT NULL) > 0
                   AND var_pop(goals_conceded) FILTER (WHERE nb_in_group IS NOT NULL) > 0
              THEN corr(nb_in_group, goals_conceded) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_in_group' AS col_a, 'clean_sheets' AS col_b,
         count(*) FILTER (WHERE nb_in_group IS NOT NULL AND clean_sheets IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_in_group IS NOT NULL AND clean_sheets IS NOT NULL) >= 2
                   AND var_pop(nb_in_group) FILTER (WHERE clean_sheets IS NOT NULL) > 0
                   AND var_pop(clean_sheets) FILTER (WHERE nb_in_group IS NOT NULL) > 0
              THEN corr(nb_in_group, clean_sheets) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_on_pitch' AS col_a, 'nb_in_group' AS col_b,
         count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND nb_in_group IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND nb_in_group IS NOT NULL) >= 2
                   AND var_pop(nb_on_pitch) FILTER (WHERE nb_in_group IS NOT NULL) > 0
                   AND var_pop(nb_in_group) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
              THEN corr(nb_on_pitch, nb_in_group) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_on_pitch' AS col_a, 'nb_on_pitch' AS col_b,
         count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND nb_on_pitch IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND nb_on_pitch IS NOT NULL) >= 2
                   AND var_pop(nb_on_pitch) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
                   AND var_pop(nb_on_pitch) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
              THEN corr(nb_on_pitch, nb_on_pitch) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_on_pitch' AS col_a, 'goals' AS col_b,
         count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND goals IS NOT NULL) >= 2
                   AND var_pop(nb_on_pitch) FILTER (WHERE goals IS NOT NULL) > 0
                   AND var_pop(goals) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
              THEN corr(nb_on_pitch, goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_on_pitch' AS col_a, 'assists' AS col_b,
         count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND assists IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND assists IS NOT NULL) >= 2
                   AND var_pop(nb_on_pitch) FILTER (WHERE assists IS NOT NULL) > 0
                   AND var_pop(assists) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
              THEN corr(nb_on_pitch, assists) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_on_pitch' AS col_a, 'own_goals' AS col_b,
         count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND own_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND own_goals IS NOT NULL) >= 2
                   AND var_pop(nb_on_pitch) FILTER (WHERE own_goals IS NOT NULL) > 0
                   AND var_pop(own_goals) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
              THEN corr(nb_on_pitch, own_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_on_pitch' AS col_a, 'yellow_cards' AS col_b,
         count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND yellow_cards IS NOT NULL) >= 2
                   AND var_pop(nb_on_pitch) FILTER (WHERE yellow_cards IS NOT NULL) > 0
                   AND var_pop(yellow_cards) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
              THEN corr(nb_on_pitch, yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_on_pitch' AS col_a, 'second_yellow_cards' AS col_b,
         count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND second_yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND second_yellow_cards IS NOT NULL) >= 2
                   AND var_pop(nb_on_pitch) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
                   AND var_pop(second_yellow_cards) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
              THEN corr(nb_on_pitch, second_yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_on_pitch' AS col_a, 'direct_red_cards' AS col_b,
         count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND direct_red_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND direct_red_cards IS NOT NULL) >= 2
                   AND var_pop(nb_on_pitch) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
                   AND var_pop(direct_red_cards) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
              THEN corr(nb_on_pitch, direct_red_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_on_pitch' AS col_a, 'penalty_goals' AS col_b,
         count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND penalty_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND penalty_goals IS NOT NULL) >= 2
                   AND var_pop(nb_on_pitch) FILTER (WHERE penalty_goals IS NOT NULL) > 0
                   AND var_pop(penalty_goals) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
              THEN corr(nb_on_pitch, penalty_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_on_pitch' AS col_a, 'minutes_played' AS col_b,
         count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND minutes_played IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND minutes_played IS NOT NULL) >= 2
                   AND var_pop(nb_on_pitch) FILTER (WHERE minutes_played IS NOT NULL) > 0
                   AND var_pop(minutes_played) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
              THEN corr(nb_on_pitch, minutes_played) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_on_pitch' AS col_a, 'goals_conceded' AS col_b,
         count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND goals_conceded IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND goals_conceded IS NOT NULL) >= 2
                   AND var_pop(nb_on_pitch) FILTER (WHERE goals_conceded IS NOT NULL) > 0
                   AND var_pop(goals_conceded) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
              THEN corr(nb_on_pitch, goals_conceded) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'nb_on_pitch' AS col_a, 'clean_sheets' AS col_b,
         count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND clean_sheets IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE nb_on_pitch IS NOT NULL AND clean_sheets IS NOT NULL) >= 2
                   AND var_pop(nb_on_pitch) FILTER (WHERE clean_sheets IS NOT NULL) > 0
                   AND var_pop(clean_sheets) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
              THEN corr(nb_on_pitch, clean_sheets) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals' AS col_a, 'nb_in_group' AS col_b,
         count(*) FILTER (WHERE goals IS NOT NULL AND nb_in_group IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals IS NOT NULL AND nb_in_group IS NOT NULL) >= 2
                   AND var_pop(goals) FILTER (WHERE nb_in_group IS NOT NULL) > 0
                   AND var_pop(nb_in_group) FILTER (WHERE goals IS NOT NULL) > 0
              THEN corr(goals, nb_in_group) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals' AS col_a, 'nb_on_pitch' AS col_b,
         count(*) FILTER (WHERE goals IS NOT NULL AND nb_on_pitch IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals IS NOT NULL AND nb_on_pitch IS NOT NULL) >= 2
                   AND var_pop(goals) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
                   AND var_pop(nb_on_pitch) FILTER (WHERE goals IS NOT NULL) > 0
              THEN corr(goals, nb_on_pitch) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals' AS col_a, 'goals' AS col_b,
         count(*) FILTER (WHERE goals IS NOT NULL AND goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals IS NOT NULL AND goals IS NOT NULL) >= 2
                   AND var_pop(goals) FILTER (WHERE goals IS NOT NULL) > 0
                   AND var_pop(goals) FILTER (WHERE goals IS NOT NULL) > 0
              THEN corr(goals, goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals' AS col_a, 'assists' AS col_b,
         count(*) FILTER (WHERE goals IS NOT NULL AND assists IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals IS NOT NULL AND assists IS NOT NULL) >= 2
                   AND var_pop(goals) FILTER (WHERE assists IS NOT NULL) > 0
                   AND var_pop(assists) FILTER (WHERE goals IS NOT NULL) > 0
              THEN corr(goals, assists) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals' AS col_a, 'own_goals' AS col_b,
         count(*) FILTER (WHERE goals IS NOT NULL AND own_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals IS NOT NULL AND own_goals IS NOT NULL) >= 2
                   AND var_pop(goals) FILTER (WHERE own_goals IS NOT NULL) > 0
                   AND var_pop(own_goals) FILTER (WHERE goals IS NOT NULL) > 0
              THEN corr(goals, own_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals' AS col_a, 'yellow_cards' AS col_b,
         count(*) FILTER (WHERE goals IS NOT NULL AND yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals IS NOT NULL AND yellow_cards IS NOT NULL) >= 2
                   AND var_pop(goals) FILTER (WHERE yellow_cards IS NOT NULL) > 0
                   AND var_pop(yellow_cards) FILTER (WHERE goals IS NOT NULL) > 0
              THEN corr(goals, yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals' AS col_a, 'second_yellow_cards' AS col_b,
         count(*) FILTER (WHERE goals IS NOT NULL AND second_yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals IS NOT NULL AND second_yellow_cards IS NOT NULL) >= 2
                   AND var_pop(goals) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
                   AND var_pop(second_yellow_cards) FILTER (WHERE goals IS NOT NULL) > 0
              THEN corr(goals, second_yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals' AS col_a, 'direct_red_cards' AS col_b,
         count(*) FILTER (WHERE goals IS NOT NULL AND direct_red_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals IS NOT NULL AND direct_red_cards IS NOT NULL) >= 2
                   AND var_pop(goals) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
                   AND var_pop(direct_red_cards) FILTER (WHERE goals IS NOT NULL) > 0
              THEN corr(goals, direct_red_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals' AS col_a, 'penalty_goals' AS col_b,
         count(*) FILTER (WHERE goals IS NOT NULL AND penalty_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals IS NOT NULL AND penalty_goals IS NOT NULL) >= 2
                   AND var_pop(goals) FILTER (WHERE penalty_goals IS NOT NULL) > 0
                   AND var_pop(penalty_goals) FILTER (WHERE goals IS NOT NULL) > 0
              THEN corr(goals, penalty_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals' AS col_a, 'minutes_played' AS col_b,
         count(*) FILTER (WHERE goals IS NOT NULL AND minutes_played IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals IS NOT NULL AND minutes_played IS NOT NULL) >= 2
                   AND var_pop(goals) FILTER (WHERE minutes_played IS NOT NULL) > 0
                   AND var_pop(minutes_played) FILTER (WHERE goals IS NOT NULL) > 0
              THEN corr(goals, minutes_played) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals' AS col_a, 'goals_conceded' AS col_b,
         count(*) FILTER (WHERE goals IS NOT NULL AND goals_conceded IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals IS NOT NULL AND goals_conceded IS NOT NULL) >= 2
                   AND var_pop(goals) FILTER (WHERE goals_conceded IS NOT NULL) > 0
                   AND var_pop(goals_conceded) FILTER (WHERE goals IS NOT NULL) > 0
              THEN corr(goals, goals_conceded) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals' AS col_a, 'clean_sheets' AS col_b,
         count(*) FILTER (WHERE goals IS NOT NULL AND clean_sheets IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals IS NOT NULL AND clean_sheets IS NOT NULL) >= 2
                   AND var_pop(goals) FILTER (WHERE clean_sheets IS NOT NULL) > 0
                   AND var_pop(clean_sheets) FILTER (WHERE goals IS NOT NULL) > 0
              THEN corr(goals, clean_sheets) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'assists' AS col_a, 'nb_in_group' AS col_b,
         count(*) FILTER (WHERE assists IS NOT NULL AND nb_in_group IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE assists IS NOT NULL AND nb_in_group IS NOT NULL) >= 2
                   AND var_pop(assists) FILTER (WHERE nb_in_group IS NOT NULL) > 0
                   AND var_pop(nb_in_group) FILTER (WHERE assists IS NOT NULL) > 0
              THEN corr(assists, nb_in_group) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'assists' AS col_a, 'nb_on_pitch' AS col_b,
         count(*) FILTER (WHERE assists IS NOT NULL AND nb_on_pitch IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE assists IS NOT NULL AND nb_on_pitch IS NOT NULL) >= 2
                   AND var_pop(assists) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
                   AND var_pop(nb_on_pitch) FILTER (WHERE assists IS NOT NULL) > 0
              THEN corr(assists, nb_on_pitch) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'assists' AS col_a, 'goals' AS col_b,
         count(*) FILTER (WHERE assists IS NOT NULL AND goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE assists IS NOT NULL AND goals IS NOT NULL) >= 2
                   AND var_pop(assists) FILTER (WHERE goals IS NOT NULL) > 0
                   AND var_pop(goals) FILTER (WHERE assists IS NOT NULL) > 0
              THEN corr(assists, goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'assists' AS col_a, 'assists' AS col_b,
         count(*) FILTER (WHERE assists IS NOT NULL AND assists IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE assists IS NOT NULL AND assists IS NOT NULL) >= 2
                   AND var_pop(assists) FILTER (WHERE assists IS NOT NULL) > 0
                   AND var_pop(assists) FILTER (WHERE assists IS NOT NULL) > 0
              THEN corr(assists, assists) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'assists' AS col_a, 'own_goals' AS col_b,
         count(*) FILTER (WHERE assists IS NOT NULL AND own_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE assists IS NOT NULL AND own_goals IS NOT NULL) >= 2
                   AND var_pop(assists) FILTER (WHERE own_goals IS NOT NULL) > 0
                   AND var_pop(own_goals) FILTER (WHERE assists IS NOT NULL) > 0
              THEN corr(assists, own_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'assists' AS col_a, 'yellow_cards' AS col_b,
         count(*) FILTER (WHERE assists IS NOT NULL AND yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE assists IS NOT NULL AND yellow_cards IS NOT NULL) >= 2
                   AND var_pop(assists) FILTER (WHERE yellow_cards IS NOT NULL) > 0
                   AND var_pop(yellow_cards) FILTER (WHERE assists IS NOT NULL) > 0
              THEN corr(assists, yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'assists' AS col_a, 'second_yellow_cards' AS col_b,
         count(*) FILTER (WHERE assists IS NOT NULL AND second_yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE assists IS NOT NULL AND second_yellow_cards IS NOT NULL) >= 2
                   AND var_pop(assists) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
                   AND var_pop(second_yellow_cards) FILTER (WHERE assists IS NOT NULL) > 0
              THEN corr(assists, second_yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'assists' AS col_a, 'direct_red_cards' AS col_b,
         count(*) FILTER (WHERE assists IS NOT NULL AND direct_red_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE assists IS NOT NULL AND direct_red_cards IS NOT NULL) >= 2
                   AND var_pop(assists) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
                   AND var_pop(direct_red_cards) FILTER (WHERE assists IS NOT NULL) > 0
              THEN corr(assists, direct_red_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'assists' AS col_a, 'penalty_goals' AS col_b,
         count(*) FILTER (WHERE assists IS NOT NULL AND penalty_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE assists IS NOT NULL AND penalty_goals IS NOT NULL) >= 2
                   AND var_pop(assists) FILTER (WHERE penalty_goals IS NOT NULL) > 0
                   AND var_pop(penalty_goals) FILTER (WHERE assists IS NOT NULL) > 0
              THEN corr(assists, penalty_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'assists' AS col_a, 'minutes_played' AS col_b,
         count(*) FILTER (WHERE assists IS NOT NULL AND minutes_played IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE assists IS NOT NULL AND minutes_played IS NOT NULL) >= 2
                   AND var_pop(assists) FILTER (WHERE minutes_played IS NOT NULL) > 0
                   AND var_pop(minutes_played) FILTER (WHERE assists IS NOT NULL) > 0
              THEN corr(assists, minutes_played) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'assists' AS col_a, 'goals_conceded' AS col_b,
         count(*) FILTER (WHERE assists IS NOT NULL AND goals_conceded IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE assists IS NOT NULL AND goals_conceded IS NOT NULL) >= 2
                   AND var_pop(assists) FILTER (WHERE goals_conceded IS NOT NULL) > 0
                   AND var_pop(goals_conceded) FILTER (WHERE assists IS NOT NULL) > 0
              THEN corr(assists, goals_conceded) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'assists' AS col_a, 'clean_sheets' AS col_b,
         count(*) FILTER (WHERE assists IS NOT NULL AND clean_sheets IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE assists IS NOT NULL AND clean_sheets IS NOT NULL) >= 2
                   AND var_pop(assists) FILTER (WHERE clean_sheets IS NOT NULL) > 0
                   AND var_pop(clean_sheets) FILTER (WHERE assists IS NOT NULL) > 0
              THEN corr(assists, clean_sheets) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'own_goals' AS col_a, 'nb_in_group' AS col_b,
         count(*) FILTER (WHERE own_goals IS NOT NULL AND nb_in_group IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE own_goals IS NOT NULL AND nb_in_group IS NOT NULL) >= 2
                   AND var_pop(own_goals) FILTER (WHERE nb_in_group IS NOT NULL) > 0
                   AND var_pop(nb_in_group) FILTER (WHERE own_goals IS NOT NULL) > 0
              THEN corr(own_goals, nb_in_group) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'own_goals' AS col_a, 'nb_on_pitch' AS col_b,
         count(*) FILTER (WHERE own_goals IS NOT NULL AND nb_on_pitch IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE own_goals IS NOT NULL AND nb_on_pitch IS NOT NULL) >= 2
                   AND var_pop(own_goals) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
                   AND var_pop(nb_on_pitch) FILTER (WHERE own_goals IS NOT NULL) > 0
              THEN corr(own_goals, nb_on_pitch) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'own_goals' AS col_a, 'goals' AS col_b,
         count(*) FILTER (WHERE own_goals IS NOT NULL AND goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE own_goals IS NOT NULL AND goals IS NOT NULL) >= 2
                   AND var_pop(own_goals) FILTER (WHERE goals IS NOT NULL) > 0
                   AND var_pop(goals) FILTER (WHERE own_goals IS NOT NULL) > 0
              THEN corr(own_goals, goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'own_goals' AS col_a, 'assists' AS col_b,
         count(*) FILTER (WHERE own_goals IS NOT NULL AND assists IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE own_goals IS NOT NULL AND assists IS NOT NULL) >= 2
                   AND var_pop(own_goals) FILTER (WHERE assists IS NOT NULL) > 0
                   AND var_pop(assists) FILTER (WHERE own_goals IS NOT NULL) > 0
              THEN corr(own_goals, assists) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'own_goals' AS col_a, 'own_goals' AS col_b,
         count(*) FILTER (WHERE own_goals IS NOT NULL AND own_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE own_goals IS NOT NULL AND own_goals IS NOT NULL) >= 2
                   AND var_pop(own_goals) FILTER (WHERE own_goals IS NOT NULL) > 0
                   AND var_pop(own_goals) FILTER (WHERE own_goals IS NOT NULL) > 0
              THEN corr(own_goals, own_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'own_goals' AS col_a, 'yellow_cards' AS col_b,
         count(*) FILTER (WHERE own_goals IS NOT NULL AND yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE own_goals IS NOT NULL AND yellow_cards IS NOT NULL) >= 2
                   AND var_pop(own_goals) FILTER (WHERE yellow_cards IS NOT NULL) > 0
                   AND var_pop(yellow_cards) FILTER (WHERE own_goals IS NOT NULL) > 0
              THEN corr(own_goals, yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'own_goals' AS col_a, 'second_yellow_cards' AS col_b,
         count(*) FILTER (WHERE own_goals IS NOT NULL AND second_yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE own_goals IS NOT NULL AND second_yellow_cards IS NOT NULL) >= 2
                   AND var_pop(own_goals) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
                   AND var_pop(second_yellow_cards) FILTER (WHERE own_goals IS NOT NULL) > 0
              THEN corr(own_goals, second_yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'own_goals' AS col_a, 'direct_red_cards' AS col_b,
         count(*) FILTER (WHERE own_goals IS NOT NULL AND direct_red_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE own_goals IS NOT NULL AND direct_red_cards IS NOT NULL) >= 2
                   AND var_pop(own_goals) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
                   AND var_pop(direct_red_cards) FILTER (WHERE own_goals IS NOT NULL) > 0
              THEN corr(own_goals, direct_red_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'own_goals' AS col_a, 'penalty_goals' AS col_b,
         count(*) FILTER (WHERE own_goals IS NOT NULL AND penalty_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE own_goals IS NOT NULL AND penalty_goals IS NOT NULL) >= 2
                   AND var_pop(own_goals) FILTER (WHERE penalty_goals IS NOT NULL) > 0
                   AND var_pop(penalty_goals) FILTER (WHERE own_goals IS NOT NULL) > 0
              THEN corr(own_goals, penalty_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'own_goals' AS col_a, 'minutes_played' AS col_b,
         count(*) FILTER (WHERE own_goals IS NOT NULL AND minutes_played IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE own_goals IS NOT NULL AND minutes_played IS NOT NULL) >= 2
                   AND var_pop(own_goals) FILTER (WHERE minutes_played IS NOT NULL) > 0
                   AND var_pop(minutes_played) FILTER (WHERE own_goals IS NOT NULL) > 0
              THEN corr(own_goals, minutes_played) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'own_goals' AS col_a, 'goals_conceded' AS col_b,
         count(*) FILTER (WHERE own_goals IS NOT NULL AND goals_conceded IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE own_goals IS NOT NULL AND goals_conceded IS NOT NULL) >= 2
                   AND var_pop(own_goals) FILTER (WHERE goals_conceded IS NOT NULL) > 0
                   AND var_pop(goals_conceded) FILTER (WHERE own_goals IS NOT NULL) > 0
              THEN corr(own_goals, goals_conceded) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'own_goals' AS col_a, 'clean_sheets' AS col_b,
         count(*) FILTER (WHERE own_goals IS NOT NULL AND clean_sheets IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE own_goals IS NOT NULL AND clean_sheets IS NOT NULL) >= 2
                   AND var_pop(own_goals) FILTER (WHERE clean_sheets IS NOT NULL) > 0
                   AND var_pop(clean_sheets) FILTER (WHERE own_goals IS NOT NULL) > 0
              THEN corr(own_goals, clean_sheets) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'yellow_cards' AS col_a, 'nb_in_group' AS col_b,
         count(*) FILTER (WHERE yellow_cards IS NOT NULL AND nb_in_group IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE yellow_cards IS NOT NULL AND nb_in_group IS NOT NULL) >= 2
                   AND var_pop(yellow_cards) FILTER (WHERE nb_in_group IS NOT NULL) > 0
                   AND var_pop(nb_in_group) FILTER (WHERE yellow_cards IS NOT NULL) > 0
              THEN corr(yellow_cards, nb_in_group) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'yellow_cards' AS col_a, 'nb_on_pitch' AS col_b,
         count(*) FILTER (WHERE yellow_cards IS NOT NULL AND nb_on_pitch IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE yellow_cards IS NOT NULL AND nb_on_pitch IS NOT NULL) >= 2
                   AND var_pop(yellow_cards) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
                   AND var_pop(nb_on_pitch) FILTER (WHERE yellow_cards IS NOT NULL) > 0
              THEN corr(yellow_cards, nb_on_pitch) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'yellow_cards' AS col_a, 'goals' AS col_b,
         count(*) FILTER (WHERE yellow_cards IS NOT NULL AND goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE yellow_cards IS NOT NULL AND goals IS NOT NULL) >= 2
                   AND var_pop(yellow_cards) FILTER (WHERE goals IS NOT NULL) > 0
                   AND var_pop(goals) FILTER (WHERE yellow_cards IS NOT NULL) > 0
              THEN corr(yellow_cards, goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'yellow_cards' AS col_a, 'assists' AS col_b,
         count(*) FILTER (WHERE yellow_cards IS NOT NULL AND assists IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE yellow_cards IS NOT NULL AND assists IS NOT NULL) >= 2
                   AND var_pop(yellow_cards) FILTER (WHERE assists IS NOT NULL) > 0
                   AND var_pop(assists) FILTER (WHERE yellow_cards IS NOT NULL) > 0
              THEN corr(yellow_cards, assists) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'yellow_cards' AS col_a, 'own_goals' AS col_b,
         count(*) FILTER (WHERE yellow_cards IS NOT NULL AND own_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE yellow_cards IS NOT NULL AND own_goals IS NOT NULL) >= 2
                   AND var_pop(yellow_cards) FILTER (WHERE own_goals IS NOT NULL) > 0
                   AND var_pop(own_goals) FILTER (WHERE yellow_cards IS NOT NULL) > 0
              THEN corr(yellow_cards, own_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'yellow_cards' AS col_a, 'yellow_cards' AS col_b,
         count(*) FILTER (WHERE yellow_cards IS NOT NULL AND yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE yellow_cards IS NOT NULL AND yellow_cards IS NOT NULL) >= 2
                   AND var_pop(yellow_cards) FILTER (WHERE yellow_cards IS NOT NULL) > 0
                   AND var_pop(yellow_cards) FILTER (WHERE yellow_cards IS NOT NULL) > 0
              THEN corr(yellow_cards, yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'yellow_cards' AS col_a, 'second_yellow_cards' AS col_b,
         count(*) FILTER (WHERE yellow_cards IS NOT NULL AND second_yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE yellow_cards IS NOT NULL AND second_yellow_cards IS NOT NULL) >= 2
                   AND var_pop(yellow_cards) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
                   AND var_pop(second_yellow_cards) FILTER (WHERE yellow_cards IS NOT NULL) > 0
              THEN corr(yellow_cards, second_yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'yellow_cards' AS col_a, 'direct_red_cards' AS col_b,
         count(*) FILTER (WHERE yellow_cards IS NOT NULL AND direct_red_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE yellow_cards IS NOT NULL AND direct_red_cards IS NOT NULL) >= 2
                   AND var_pop(yellow_cards) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
                   AND var_pop(direct_red_cards) FILTER (WHERE yellow_cards IS NOT NULL) > 0
              THEN corr(yellow_cards, direct_red_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'yellow_cards' AS col_a, 'penalty_goals' AS col_b,
         count(*) FILTER (WHERE yellow_cards IS NOT NULL AND penalty_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE yellow_cards IS NOT NULL AND penalty_goals IS NOT NULL) >= 2
                   AND var_pop(yellow_cards) FILTER (WHERE penalty_goals IS NOT NULL) > 0
                   AND var_pop(penalty_goals) FILTER (WHERE yellow_cards IS NOT NULL) > 0
              THEN corr(yellow_cards, penalty_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'yellow_cards' AS col_a, 'minutes_played' AS col_b,
         count(*) FILTER (WHERE yellow_cards IS NOT NULL AND minutes_played IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE yellow_cards IS NOT NULL AND minutes_played IS NOT NULL) >= 2
                   AND var_pop(yellow_cards) FILTER (WHERE minutes_played IS NOT NULL) > 0
                   AND var_pop(minutes_played) FILTER (WHERE yellow_cards IS NOT NULL) > 0
              THEN corr(yellow_cards, minutes_played) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'yellow_cards' AS col_a, 'goals_conceded' AS col_b,
         count(*) FILTER (WHERE yellow_cards IS NOT NULL AND goals_conceded IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE yellow_cards IS NOT NULL AND goals_conceded IS NOT NULL) >= 2
                   AND var_pop(yellow_cards) FILTER (WHERE goals_conceded IS NOT NULL) > 0
                   AND var_pop(goals_conceded) FILTER (WHERE yellow_cards IS NOT NULL) > 0
              THEN corr(yellow_cards, goals_conceded) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'yellow_cards' AS col_a, 'clean_sheets' AS col_b,
         count(*) FILTER (WHERE yellow_cards IS NOT NULL AND clean_sheets IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE yellow_cards IS NOT NULL AND clean_sheets IS NOT NULL) >= 2
                   AND var_pop(yellow_cards) FILTER (WHERE clean_sheets IS NOT NULL) > 0
                   AND var_pop(clean_sheets) FILTER (WHERE yellow_cards IS NOT NULL) > 0
              THEN corr(yellow_cards, clean_sheets) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'second_yellow_cards' AS col_a, 'nb_in_group' AS col_b,
         count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND nb_in_group IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND nb_in_group IS NOT NULL) >= 2
                   AND var_pop(second_yellow_cards) FILTER (WHERE nb_in_group IS NOT NULL) > 0
                   AND var_pop(nb_in_group) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
              THEN corr(second_yellow_cards, nb_in_group) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'second_yellow_cards' AS col_a, 'nb_on_pitch' AS col_b,
         count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND nb_on_pitch IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND nb_on_pitch IS NOT NULL) >= 2
                   AND var_pop(second_yellow_cards) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
                   AND var_pop(nb_on_pitch) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
              THEN corr(second_yellow_cards, nb_on_pitch) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'second_yellow_cards' AS col_a, 'goals' AS col_b,
         count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND goals IS NOT NULL) >= 2
                   AND var_pop(second_yellow_cards) FILTER (WHERE goals IS NOT NULL) > 0
                   AND var_pop(goals) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
              THEN corr(second_yellow_cards, goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'second_yellow_cards' AS col_a, 'assists' AS col_b,
         count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND assists IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND assists IS NOT NULL) >= 2
                   AND var_pop(second_yellow_cards) FILTER (WHERE assists IS NOT NULL) > 0
                   AND var_pop(assists) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
              THEN corr(second_yellow_cards, assists) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'second_yellow_cards' AS col_a, 'own_goals' AS col_b,
         count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND own_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND own_goals IS NOT NULL) >= 2
                   AND var_pop(second_yellow_cards) FILTER (WHERE own_goals IS NOT NULL) > 0
                   AND var_pop(own_goals) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
              THEN corr(second_yellow_cards, own_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'second_yellow_cards' AS col_a, 'yellow_cards' AS col_b,
         count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND yellow_cards IS NOT NULL) >= 2
                   AND var_pop(second_yellow_cards) FILTER (WHERE yellow_cards IS NOT NULL) > 0
                   AND var_pop(yellow_cards) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
              THEN corr(second_yellow_cards, yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'second_yellow_cards' AS col_a, 'second_yellow_cards' AS col_b,
         count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND second_yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND second_yellow_cards IS NOT NULL) >= 2
                   AND var_pop(second_yellow_cards) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
                   AND var_pop(second_yellow_cards) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
              THEN corr(second_yellow_cards, second_yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'second_yellow_cards' AS col_a, 'direct_red_cards' AS col_b,
         count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND direct_red_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND direct_red_cards IS NOT NULL) >= 2
                   AND var_pop(second_yellow_cards) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
                   AND var_pop(direct_red_cards) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
              THEN corr(second_yellow_cards, direct_red_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'second_yellow_cards' AS col_a, 'penalty_goals' AS col_b,
         count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND penalty_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND penalty_goals IS NOT NULL) >= 2
                   AND var_pop(second_yellow_cards) FILTER (WHERE penalty_goals IS NOT NULL) > 0
                   AND var_pop(penalty_goals) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
              THEN corr(second_yellow_cards, penalty_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'second_yellow_cards' AS col_a, 'minutes_played' AS col_b,
         count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND minutes_played IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND minutes_played IS NOT NULL) >= 2
                   AND var_pop(second_yellow_cards) FILTER (WHERE minutes_played IS NOT NULL) > 0
                   AND var_pop(minutes_played) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
              THEN corr(second_yellow_cards, minutes_played) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'second_yellow_cards' AS col_a, 'goals_conceded' AS col_b,
         count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND goals_conceded IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND goals_conceded IS NOT NULL) >= 2
                   AND var_pop(second_yellow_cards) FILTER (WHERE goals_conceded IS NOT NULL) > 0
                   AND var_pop(goals_conceded) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
              THEN corr(second_yellow_cards, goals_conceded) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'second_yellow_cards' AS col_a, 'clean_sheets' AS col_b,
         count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND clean_sheets IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE second_yellow_cards IS NOT NULL AND clean_sheets IS NOT NULL) >= 2
                   AND var_pop(second_yellow_cards) FILTER (WHERE clean_sheets IS NOT NULL) > 0
                   AND var_pop(clean_sheets) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
              THEN corr(second_yellow_cards, clean_sheets) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'direct_red_cards' AS col_a, 'nb_in_group' AS col_b,
         count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND nb_in_group IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND nb_in_group IS NOT NULL) >= 2
                   AND var_pop(direct_red_cards) FILTER (WHERE nb_in_group IS NOT NULL) > 0
                   AND var_pop(nb_in_group) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
              THEN corr(direct_red_cards, nb_in_group) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'direct_red_cards' AS col_a, 'nb_on_pitch' AS col_b,
         count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND nb_on_pitch IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND nb_on_pitch IS NOT NULL) >= 2
                   AND var_pop(direct_red_cards) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
                   AND var_pop(nb_on_pitch) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
              THEN corr(direct_red_cards, nb_on_pitch) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'direct_red_cards' AS col_a, 'goals' AS col_b,
         count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND goals IS NOT NULL) >= 2
                   AND var_pop(direct_red_cards) FILTER (WHERE goals IS NOT NULL) > 0
                   AND var_pop(goals) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
              THEN corr(direct_red_cards, goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'direct_red_cards' AS col_a, 'assists' AS col_b,
         count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND assists IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND assists IS NOT NULL) >= 2
                   AND var_pop(direct_red_cards) FILTER (WHERE assists IS NOT NULL) > 0
                   AND var_pop(assists) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
              THEN corr(direct_red_cards, assists) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'direct_red_cards' AS col_a, 'own_goals' AS col_b,
         count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND own_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND own_goals IS NOT NULL) >= 2
                   AND var_pop(direct_red_cards) FILTER (WHERE own_goals IS NOT NULL) > 0
                   AND var_pop(own_goals) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
              THEN corr(direct_red_cards, own_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'direct_red_cards' AS col_a, 'yellow_cards' AS col_b,
         count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND yellow_cards IS NOT NULL) >= 2
                   AND var_pop(direct_red_cards) FILTER (WHERE yellow_cards IS NOT NULL) > 0
                   AND var_pop(yellow_cards) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
              THEN corr(direct_red_cards, yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'direct_red_cards' AS col_a, 'second_yellow_cards' AS col_b,
         count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND second_yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND second_yellow_cards IS NOT NULL) >= 2
                   AND var_pop(direct_red_cards) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
                   AND var_pop(second_yellow_cards) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
              THEN corr(direct_red_cards, second_yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'direct_red_cards' AS col_a, 'direct_red_cards' AS col_b,
         count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND direct_red_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND direct_red_cards IS NOT NULL) >= 2
                   AND var_pop(direct_red_cards) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
                   AND var_pop(direct_red_cards) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
              THEN corr(direct_red_cards, direct_red_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'direct_red_cards' AS col_a, 'penalty_goals' AS col_b,
         count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND penalty_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND penalty_goals IS NOT NULL) >= 2
                   AND var_pop(direct_red_cards) FILTER (WHERE penalty_goals IS NOT NULL) > 0
                   AND var_pop(penalty_goals) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
              THEN corr(direct_red_cards, penalty_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'direct_red_cards' AS col_a, 'minutes_played' AS col_b,
         count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND minutes_played IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND minutes_played IS NOT NULL) >= 2
                   AND var_pop(direct_red_cards) FILTER (WHERE minutes_played IS NOT NULL) > 0
                   AND var_pop(minutes_played) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
              THEN corr(direct_red_cards, minutes_played) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'direct_red_cards' AS col_a, 'goals_conceded' AS col_b,
         count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND goals_conceded IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND goals_conceded IS NOT NULL) >= 2
                   AND var_pop(direct_red_cards) FILTER (WHERE goals_conceded IS NOT NULL) > 0
                   AND var_pop(goals_conceded) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
              THEN corr(direct_red_cards, goals_conceded) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'direct_red_cards' AS col_a, 'clean_sheets' AS col_b,
         count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND clean_sheets IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE direct_red_cards IS NOT NULL AND clean_sheets IS NOT NULL) >= 2
                   AND var_pop(direct_red_cards) FILTER (WHERE clean_sheets IS NOT NULL) > 0
                   AND var_pop(clean_sheets) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
              THEN corr(direct_red_cards, clean_sheets) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'penalty_goals' AS col_a, 'nb_in_group' AS col_b,
         count(*) FILTER (WHERE penalty_goals IS NOT NULL AND nb_in_group IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE penalty_goals IS NOT NULL AND nb_in_group IS NOT NULL) >= 2
                   AND var_pop(penalty_goals) FILTER (WHERE nb_in_group IS NOT NULL) > 0
                   AND var_pop(nb_in_group) FILTER (WHERE penalty_goals IS NOT NULL) > 0
              THEN corr(penalty_goals, nb_in_group) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'penalty_goals' AS col_a, 'nb_on_pitch' AS col_b,
         count(*) FILTER (WHERE penalty_goals IS NOT NULL AND nb_on_pitch IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE penalty_goals IS NOT NULL AND nb_on_pitch IS NOT NULL) >= 2
                   AND var_pop(penalty_goals) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
                   AND var_pop(nb_on_pitch) FILTER (WHERE penalty_goals IS NOT NULL) > 0
              THEN corr(penalty_goals, nb_on_pitch) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'penalty_goals' AS col_a, 'goals' AS col_b,
         count(*) FILTER (WHERE penalty_goals IS NOT NULL AND goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE penalty_goals IS NOT NULL AND goals IS NOT NULL) >= 2
                   AND var_pop(penalty_goals) FILTER (WHERE goals IS NOT NULL) > 0
                   AND var_pop(goals) FILTER (WHERE penalty_goals IS NOT NULL) > 0
              THEN corr(penalty_goals, goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'penalty_goals' AS col_a, 'assists' AS col_b,
         count(*) FILTER (WHERE penalty_goals IS NOT NULL AND assists IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE penalty_goals IS NOT NULL AND assists IS NOT NULL) >= 2
                   AND var_pop(penalty_goals) FILTER (WHERE assists IS NOT NULL) > 0
                   AND var_pop(assists) FILTER (WHERE penalty_goals IS NOT NULL) > 0
              THEN corr(penalty_goals, assists) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'penalty_goals' AS col_a, 'own_goals' AS col_b,
         count(*) FILTER (WHERE penalty_goals IS NOT NULL AND own_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE penalty_goals IS NOT NULL AND own_goals IS NOT NULL) >= 2
                   AND var_pop(penalty_goals) FILTER (WHERE own_goals IS NOT NULL) > 0
                   AND var_pop(own_goals) FILTER (WHERE penalty_goals IS NOT NULL) > 0
              THEN corr(penalty_goals, own_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'penalty_goals' AS col_a, 'yellow_cards' AS col_b,
         count(*) FILTER (WHERE penalty_goals IS NOT NULL AND yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE penalty_goals IS NOT NULL AND yellow_cards IS NOT NULL) >= 2
                   AND var_pop(penalty_goals) FILTER (WHERE yellow_cards IS NOT NULL) > 0
                   AND var_pop(yellow_cards) FILTER (WHERE penalty_goals IS NOT NULL) > 0
              THEN corr(penalty_goals, yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'penalty_goals' AS col_a, 'second_yellow_cards' AS col_b,
         count(*) FILTER (WHERE penalty_goals IS NOT NULL AND second_yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE penalty_goals IS NOT NULL AND second_yellow_cards IS NOT NULL) >= 2
                   AND var_pop(penalty_goals) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
                   AND var_pop(second_yellow_cards) FILTER (WHERE penalty_goals IS NOT NULL) > 0
              THEN corr(penalty_goals, second_yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'penalty_goals' AS col_a, 'direct_red_cards' AS col_b,
         count(*) FILTER (WHERE penalty_goals IS NOT NULL AND direct_red_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE penalty_goals IS NOT NULL AND direct_red_cards IS NOT NULL) >= 2
                   AND var_pop(penalty_goals) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
                   AND var_pop(direct_red_cards) FILTER (WHERE penalty_goals IS NOT NULL) > 0
              THEN corr(penalty_goals, direct_red_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'penalty_goals' AS col_a, 'penalty_goals' AS col_b,
         count(*) FILTER (WHERE penalty_goals IS NOT NULL AND penalty_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE penalty_goals IS NOT NULL AND penalty_goals IS NOT NULL) >= 2
                   AND var_pop(penalty_goals) FILTER (WHERE penalty_goals IS NOT NULL) > 0
                   AND var_pop(penalty_goals) FILTER (WHERE penalty_goals IS NOT NULL) > 0
              THEN corr(penalty_goals, penalty_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'penalty_goals' AS col_a, 'minutes_played' AS col_b,
         count(*) FILTER (WHERE penalty_goals IS NOT NULL AND minutes_played IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE penalty_goals IS NOT NULL AND minutes_played IS NOT NULL) >= 2
                   AND var_pop(penalty_goals) FILTER (WHERE minutes_played IS NOT NULL) > 0
                   AND var_pop(minutes_played) FILTER (WHERE penalty_goals IS NOT NULL) > 0
              THEN corr(penalty_goals, minutes_played) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'penalty_goals' AS col_a, 'goals_conceded' AS col_b,
         count(*) FILTER (WHERE penalty_goals IS NOT NULL AND goals_conceded IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE penalty_goals IS NOT NULL AND goals_conceded IS NOT NULL) >= 2
                   AND var_pop(penalty_goals) FILTER (WHERE goals_conceded IS NOT NULL) > 0
                   AND var_pop(goals_conceded) FILTER (WHERE penalty_goals IS NOT NULL) > 0
              THEN corr(penalty_goals, goals_conceded) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'penalty_goals' AS col_a, 'clean_sheets' AS col_b,
         count(*) FILTER (WHERE penalty_goals IS NOT NULL AND clean_sheets IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE penalty_goals IS NOT NULL AND clean_sheets IS NOT NULL) >= 2
                   AND var_pop(penalty_goals) FILTER (WHERE clean_sheets IS NOT NULL) > 0
                   AND var_pop(clean_sheets) FILTER (WHERE penalty_goals IS NOT NULL) > 0
              THEN corr(penalty_goals, clean_sheets) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'minutes_played' AS col_a, 'nb_in_group' AS col_b,
         count(*) FILTER (WHERE minutes_played IS NOT NULL AND nb_in_group IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE minutes_played IS NOT NULL AND nb_in_group IS NOT NULL) >= 2
                   AND var_pop(minutes_played) FILTER (WHERE nb_in_group IS NOT NULL) > 0
                   AND var_pop(nb_in_group) FILTER (WHERE minutes_played IS NOT NULL) > 0
              THEN corr(minutes_played, nb_in_group) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'minutes_played' AS col_a, 'nb_on_pitch' AS col_b,
         count(*) FILTER (WHERE minutes_played IS NOT NULL AND nb_on_pitch IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE minutes_played IS NOT NULL AND nb_on_pitch IS NOT NULL) >= 2
                   AND var_pop(minutes_played) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
                   AND var_pop(nb_on_pitch) FILTER (WHERE minutes_played IS NOT NULL) > 0
              THEN corr(minutes_played, nb_on_pitch) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'minutes_played' AS col_a, 'goals' AS col_b,
         count(*) FILTER (WHERE minutes_played IS NOT NULL AND goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE minutes_played IS NOT NULL AND goals IS NOT NULL) >= 2
                   AND var_pop(minutes_played) FILTER (WHERE goals IS NOT NULL) > 0
                   AND var_pop(goals) FILTER (WHERE minutes_played IS NOT NULL) > 0
              THEN corr(minutes_played, goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'minutes_played' AS col_a, 'assists' AS col_b,
         count(*) FILTER (WHERE minutes_played IS NOT NULL AND assists IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE minutes_played IS NOT NULL AND assists IS NOT NULL) >= 2
                   AND var_pop(minutes_played) FILTER (WHERE assists IS NOT NULL) > 0
                   AND var_pop(assists) FILTER (WHERE minutes_played IS NOT NULL) > 0
              THEN corr(minutes_played, assists) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'minutes_played' AS col_a, 'own_goals' AS col_b,
         count(*) FILTER (WHERE minutes_played IS NOT NULL AND own_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE minutes_played IS NOT NULL AND own_goals IS NOT NULL) >= 2
                   AND var_pop(minutes_played) FILTER (WHERE own_goals IS NOT NULL) > 0
                   AND var_pop(own_goals) FILTER (WHERE minutes_played IS NOT NULL) > 0
              THEN corr(minutes_played, own_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'minutes_played' AS col_a, 'yellow_cards' AS col_b,
         count(*) FILTER (WHERE minutes_played IS NOT NULL AND yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE minutes_played IS NOT NULL AND yellow_cards IS NOT NULL) >= 2
                   AND var_pop(minutes_played) FILTER (WHERE yellow_cards IS NOT NULL) > 0
                   AND var_pop(yellow_cards) FILTER (WHERE minutes_played IS NOT NULL) > 0
              THEN corr(minutes_played, yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'minutes_played' AS col_a, 'second_yellow_cards' AS col_b,
         count(*) FILTER (WHERE minutes_played IS NOT NULL AND second_yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE minutes_played IS NOT NULL AND second_yellow_cards IS NOT NULL) >= 2
                   AND var_pop(minutes_played) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
                   AND var_pop(second_yellow_cards) FILTER (WHERE minutes_played IS NOT NULL) > 0
              THEN corr(minutes_played, second_yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'minutes_played' AS col_a, 'direct_red_cards' AS col_b,
         count(*) FILTER (WHERE minutes_played IS NOT NULL AND direct_red_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE minutes_played IS NOT NULL AND direct_red_cards IS NOT NULL) >= 2
                   AND var_pop(minutes_played) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
                   AND var_pop(direct_red_cards) FILTER (WHERE minutes_played IS NOT NULL) > 0
              THEN corr(minutes_played, direct_red_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'minutes_played' AS col_a, 'penalty_goals' AS col_b,
         count(*) FILTER (WHERE minutes_played IS NOT NULL AND penalty_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE minutes_played IS NOT NULL AND penalty_goals IS NOT NULL) >= 2
                   AND var_pop(minutes_played) FILTER (WHERE penalty_goals IS NOT NULL) > 0
                   AND var_pop(penalty_goals) FILTER (WHERE minutes_played IS NOT NULL) > 0
              THEN corr(minutes_played, penalty_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'minutes_played' AS col_a, 'minutes_played' AS col_b,
         count(*) FILTER (WHERE minutes_played IS NOT NULL AND minutes_played IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE minutes_played IS NOT NULL AND minutes_played IS NOT NULL) >= 2
                   AND var_pop(minutes_played) FILTER (WHERE minutes_played IS NOT NULL) > 0
                   AND var_pop(minutes_played) FILTER (WHERE minutes_played IS NOT NULL) > 0
              THEN corr(minutes_played, minutes_played) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'minutes_played' AS col_a, 'goals_conceded' AS col_b,
         count(*) FILTER (WHERE minutes_played IS NOT NULL AND goals_conceded IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE minutes_played IS NOT NULL AND goals_conceded IS NOT NULL) >= 2
                   AND var_pop(minutes_played) FILTER (WHERE goals_conceded IS NOT NULL) > 0
                   AND var_pop(goals_conceded) FILTER (WHERE minutes_played IS NOT NULL) > 0
              THEN corr(minutes_played, goals_conceded) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'minutes_played' AS col_a, 'clean_sheets' AS col_b,
         count(*) FILTER (WHERE minutes_played IS NOT NULL AND clean_sheets IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE minutes_played IS NOT NULL AND clean_sheets IS NOT NULL) >= 2
                   AND var_pop(minutes_played) FILTER (WHERE clean_sheets IS NOT NULL) > 0
                   AND var_pop(clean_sheets) FILTER (WHERE minutes_played IS NOT NULL) > 0
              THEN corr(minutes_played, clean_sheets) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals_conceded' AS col_a, 'nb_in_group' AS col_b,
         count(*) FILTER (WHERE goals_conceded IS NOT NULL AND nb_in_group IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals_conceded IS NOT NULL AND nb_in_group IS NOT NULL) >= 2
                   AND var_pop(goals_conceded) FILTER (WHERE nb_in_group IS NOT NULL) > 0
                   AND var_pop(nb_in_group) FILTER (WHERE goals_conceded IS NOT NULL) > 0
              THEN corr(goals_conceded, nb_in_group) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals_conceded' AS col_a, 'nb_on_pitch' AS col_b,
         count(*) FILTER (WHERE goals_conceded IS NOT NULL AND nb_on_pitch IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals_conceded IS NOT NULL AND nb_on_pitch IS NOT NULL) >= 2
                   AND var_pop(goals_conceded) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
                   AND var_pop(nb_on_pitch) FILTER (WHERE goals_conceded IS NOT NULL) > 0
              THEN corr(goals_conceded, nb_on_pitch) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals_conceded' AS col_a, 'goals' AS col_b,
         count(*) FILTER (WHERE goals_conceded IS NOT NULL AND goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals_conceded IS NOT NULL AND goals IS NOT NULL) >= 2
                   AND var_pop(goals_conceded) FILTER (WHERE goals IS NOT NULL) > 0
                   AND var_pop(goals) FILTER (WHERE goals_conceded IS NOT NULL) > 0
              THEN corr(goals_conceded, goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals_conceded' AS col_a, 'assists' AS col_b,
         count(*) FILTER (WHERE goals_conceded IS NOT NULL AND assists IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals_conceded IS NOT NULL AND assists IS NOT NULL) >= 2
                   AND var_pop(goals_conceded) FILTER (WHERE assists IS NOT NULL) > 0
                   AND var_pop(assists) FILTER (WHERE goals_conceded IS NOT NULL) > 0
              THEN corr(goals_conceded, assists) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals_conceded' AS col_a, 'own_goals' AS col_b,
         count(*) FILTER (WHERE goals_conceded IS NOT NULL AND own_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals_conceded IS NOT NULL AND own_goals IS NOT NULL) >= 2
                   AND var_pop(goals_conceded) FILTER (WHERE own_goals IS NOT NULL) > 0
                   AND var_pop(own_goals) FILTER (WHERE goals_conceded IS NOT NULL) > 0
              THEN corr(goals_conceded, own_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals_conceded' AS col_a, 'yellow_cards' AS col_b,
         count(*) FILTER (WHERE goals_conceded IS NOT NULL AND yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals_conceded IS NOT NULL AND yellow_cards IS NOT NULL) >= 2
                   AND var_pop(goals_conceded) FILTER (WHERE yellow_cards IS NOT NULL) > 0
                   AND var_pop(yellow_cards) FILTER (WHERE goals_conceded IS NOT NULL) > 0
              THEN corr(goals_conceded, yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals_conceded' AS col_a, 'second_yellow_cards' AS col_b,
         count(*) FILTER (WHERE goals_conceded IS NOT NULL AND second_yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals_conceded IS NOT NULL AND second_yellow_cards IS NOT NULL) >= 2
                   AND var_pop(goals_conceded) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
                   AND var_pop(second_yellow_cards) FILTER (WHERE goals_conceded IS NOT NULL) > 0
              THEN corr(goals_conceded, second_yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals_conceded' AS col_a, 'direct_red_cards' AS col_b,
         count(*) FILTER (WHERE goals_conceded IS NOT NULL AND direct_red_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals_conceded IS NOT NULL AND direct_red_cards IS NOT NULL) >= 2
                   AND var_pop(goals_conceded) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
                   AND var_pop(direct_red_cards) FILTER (WHERE goals_conceded IS NOT NULL) > 0
              THEN corr(goals_conceded, direct_red_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals_conceded' AS col_a, 'penalty_goals' AS col_b,
         count(*) FILTER (WHERE goals_conceded IS NOT NULL AND penalty_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals_conceded IS NOT NULL AND penalty_goals IS NOT NULL) >= 2
                   AND var_pop(goals_conceded) FILTER (WHERE penalty_goals IS NOT NULL) > 0
                   AND var_pop(penalty_goals) FILTER (WHERE goals_conceded IS NOT NULL) > 0
              THEN corr(goals_conceded, penalty_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals_conceded' AS col_a, 'minutes_played' AS col_b,
         count(*) FILTER (WHERE goals_conceded IS NOT NULL AND minutes_played IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals_conceded IS NOT NULL AND minutes_played IS NOT NULL) >= 2
                   AND var_pop(goals_conceded) FILTER (WHERE minutes_played IS NOT NULL) > 0
                   AND var_pop(minutes_played) FILTER (WHERE goals_conceded IS NOT NULL) > 0
              THEN corr(goals_conceded, minutes_played) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals_conceded' AS col_a, 'goals_conceded' AS col_b,
         count(*) FILTER (WHERE goals_conceded IS NOT NULL AND goals_conceded IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals_conceded IS NOT NULL AND goals_conceded IS NOT NULL) >= 2
                   AND var_pop(goals_conceded) FILTER (WHERE goals_conceded IS NOT NULL) > 0
                   AND var_pop(goals_conceded) FILTER (WHERE goals_conceded IS NOT NULL) > 0
              THEN corr(goals_conceded, goals_conceded) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'goals_conceded' AS col_a, 'clean_sheets' AS col_b,
         count(*) FILTER (WHERE goals_conceded IS NOT NULL AND clean_sheets IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE goals_conceded IS NOT NULL AND clean_sheets IS NOT NULL) >= 2
                   AND var_pop(goals_conceded) FILTER (WHERE clean_sheets IS NOT NULL) > 0
                   AND var_pop(clean_sheets) FILTER (WHERE goals_conceded IS NOT NULL) > 0
              THEN corr(goals_conceded, clean_sheets) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'clean_sheets' AS col_a, 'nb_in_group' AS col_b,
         count(*) FILTER (WHERE clean_sheets IS NOT NULL AND nb_in_group IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE clean_sheets IS NOT NULL AND nb_in_group IS NOT NULL) >= 2
                   AND var_pop(clean_sheets) FILTER (WHERE nb_in_group IS NOT NULL) > 0
                   AND var_pop(nb_in_group) FILTER (WHERE clean_sheets IS NOT NULL) > 0
              THEN corr(clean_sheets, nb_in_group) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'clean_sheets' AS col_a, 'nb_on_pitch' AS col_b,
         count(*) FILTER (WHERE clean_sheets IS NOT NULL AND nb_on_pitch IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE clean_sheets IS NOT NULL AND nb_on_pitch IS NOT NULL) >= 2
                   AND var_pop(clean_sheets) FILTER (WHERE nb_on_pitch IS NOT NULL) > 0
                   AND var_pop(nb_on_pitch) FILTER (WHERE clean_sheets IS NOT NULL) > 0
              THEN corr(clean_sheets, nb_on_pitch) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'clean_sheets' AS col_a, 'goals' AS col_b,
         count(*) FILTER (WHERE clean_sheets IS NOT NULL AND goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE clean_sheets IS NOT NULL AND goals IS NOT NULL) >= 2
                   AND var_pop(clean_sheets) FILTER (WHERE goals IS NOT NULL) > 0
                   AND var_pop(goals) FILTER (WHERE clean_sheets IS NOT NULL) > 0
              THEN corr(clean_sheets, goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'clean_sheets' AS col_a, 'assists' AS col_b,
         count(*) FILTER (WHERE clean_sheets IS NOT NULL AND assists IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE clean_sheets IS NOT NULL AND assists IS NOT NULL) >= 2
                   AND var_pop(clean_sheets) FILTER (WHERE assists IS NOT NULL) > 0
                   AND var_pop(assists) FILTER (WHERE clean_sheets IS NOT NULL) > 0
              THEN corr(clean_sheets, assists) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'clean_sheets' AS col_a, 'own_goals' AS col_b,
         count(*) FILTER (WHERE clean_sheets IS NOT NULL AND own_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE clean_sheets IS NOT NULL AND own_goals IS NOT NULL) >= 2
                   AND var_pop(clean_sheets) FILTER (WHERE own_goals IS NOT NULL) > 0
                   AND var_pop(own_goals) FILTER (WHERE clean_sheets IS NOT NULL) > 0
              THEN corr(clean_sheets, own_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'clean_sheets' AS col_a, 'yellow_cards' AS col_b,
         count(*) FILTER (WHERE clean_sheets IS NOT NULL AND yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE clean_sheets IS NOT NULL AND yellow_cards IS NOT NULL) >= 2
                   AND var_pop(clean_sheets) FILTER (WHERE yellow_cards IS NOT NULL) > 0
                   AND var_pop(yellow_cards) FILTER (WHERE clean_sheets IS NOT NULL) > 0
              THEN corr(clean_sheets, yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'clean_sheets' AS col_a, 'second_yellow_cards' AS col_b,
         count(*) FILTER (WHERE clean_sheets IS NOT NULL AND second_yellow_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE clean_sheets IS NOT NULL AND second_yellow_cards IS NOT NULL) >= 2
                   AND var_pop(clean_sheets) FILTER (WHERE second_yellow_cards IS NOT NULL) > 0
                   AND var_pop(second_yellow_cards) FILTER (WHERE clean_sheets IS NOT NULL) > 0
              THEN corr(clean_sheets, second_yellow_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'clean_sheets' AS col_a, 'direct_red_cards' AS col_b,
         count(*) FILTER (WHERE clean_sheets IS NOT NULL AND direct_red_cards IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE clean_sheets IS NOT NULL AND direct_red_cards IS NOT NULL) >= 2
                   AND var_pop(clean_sheets) FILTER (WHERE direct_red_cards IS NOT NULL) > 0
                   AND var_pop(direct_red_cards) FILTER (WHERE clean_sheets IS NOT NULL) > 0
              THEN corr(clean_sheets, direct_red_cards) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'clean_sheets' AS col_a, 'penalty_goals' AS col_b,
         count(*) FILTER (WHERE clean_sheets IS NOT NULL AND penalty_goals IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE clean_sheets IS NOT NULL AND penalty_goals IS NOT NULL) >= 2
                   AND var_pop(clean_sheets) FILTER (WHERE penalty_goals IS NOT NULL) > 0
                   AND var_pop(penalty_goals) FILTER (WHERE clean_sheets IS NOT NULL) > 0
              THEN corr(clean_sheets, penalty_goals) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'clean_sheets' AS col_a, 'minutes_played' AS col_b,
         count(*) FILTER (WHERE clean_sheets IS NOT NULL AND minutes_played IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE clean_sheets IS NOT NULL AND minutes_played IS NOT NULL) >= 2
                   AND var_pop(clean_sheets) FILTER (WHERE minutes_played IS NOT NULL) > 0
                   AND var_pop(minutes_played) FILTER (WHERE clean_sheets IS NOT NULL) > 0
              THEN corr(clean_sheets, minutes_played) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'clean_sheets' AS col_a, 'goals_conceded' AS col_b,
         count(*) FILTER (WHERE clean_sheets IS NOT NULL AND goals_conceded IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE clean_sheets IS NOT NULL AND goals_conceded IS NOT NULL) >= 2
                   AND var_pop(clean_sheets) FILTER (WHERE goals_conceded IS NOT NULL) > 0
                   AND var_pop(goals_conceded) FILTER (WHERE clean_sheets IS NOT NULL) > 0
              THEN corr(clean_sheets, goals_conceded) END AS correlation
  FROM player_performances
  UNION ALL
  SELECT 'clean_sheets' AS col_a, 'clean_sheets' AS col_b,
         count(*) FILTER (WHERE clean_sheets IS NOT NULL AND clean_sheets IS NOT NULL) AS pairs,
         CASE WHEN count(*) FILTER (WHERE clean_sheets IS NOT NULL AND clean_sheets IS NOT NULL) >= 2
                   AND var_pop(clean_sheets) FILTER (WHERE clean_sheets IS NOT NULL) > 0
                   AND var_pop(clean_sheets) FILTER (WHERE clean_sheets IS NOT NULL) > 0
              THEN corr(clean_sheets, clean_sheets) END AS correlation
  FROM player_performances
)
SELECT col_a, col_b, CAST(pairs AS BIGINT) AS pairs, CAST(correlation AS DOUBLE) AS correlation FROM c
