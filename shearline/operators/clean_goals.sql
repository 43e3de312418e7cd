SELECT month, year, goal FROM clean_goals
