-- uses: stack_sides, team_ewma_form
SELECT * FROM stack_sides JOIN team_ewma_form USING (game_id, side, league_id, team)
