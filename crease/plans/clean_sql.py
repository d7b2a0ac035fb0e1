"""The clean league in SQL, for reference queries run by DuckDB.

`CLEAN_LEAGUE_CTES` defines five named subqueries over the raw tables with
the rules of `crease.plans.ingest`: clean_matches, clean_rosters,
clean_deliveries, clean_wickets and clean_extras.  Reference queries start
with `WITH {CLEAN_LEAGUE_CTES}` and read those instead of the raw feeds.
"""

CLEAN_LEAGUE_CTES = r"""
clean_matches AS (
    SELECT * FROM matches
    WHERE coalesce(team_1 <> team_2
        AND toss_winner IN (team_1, team_2)
        AND lower(trim(toss_decision)) IN ('bat', 'field')
        AND (match_winner IS NULL OR match_winner IN (team_1, team_2)), false)
),
clean_rosters AS (
    SELECT DISTINCT pm.match_id, pm.player_id, pm.team_id
    FROM player_match pm JOIN matches m ON m.match_id = pm.match_id
    WHERE pm.team_id IN (m.team_1, m.team_2)
),
clean_deliveries AS (
    SELECT b.match_id, b.innings_no, b.over_id, b.ball_id, b.team_batting,
           b.team_bowling, b.striker_batting_position, b.striker, b.bowler,
           b.runs_scored, b.recorded_at
    FROM ball_by_ball b JOIN matches m ON m.match_id = b.match_id
    WHERE b.innings_no IN (1, 2) AND b.over_id BETWEEN 1 AND 20
      AND b.ball_id >= 1 AND b.runs_scored BETWEEN 0 AND 6
      AND ((b.team_batting = m.team_1 AND b.team_bowling = m.team_2)
        OR (b.team_batting = m.team_2 AND b.team_bowling = m.team_1))
    QUALIFY row_number() OVER (
        PARTITION BY b.match_id, b.innings_no, b.over_id, b.ball_id
        ORDER BY b.recorded_at DESC) = 1
),
clean_wickets AS (
    SELECT DISTINCT w.match_id, w.innings_no, w.over_id, w.ball_id, w.player_out,
           lower(regexp_replace(w.kind_out, '^\s+|\s+$', '', 'g')) AS kind_out
    FROM wicket_taken w
    WHERE EXISTS (SELECT 1 FROM ball_by_ball b
                  WHERE b.match_id = w.match_id AND b.innings_no = w.innings_no
                    AND b.over_id = w.over_id AND b.ball_id = w.ball_id)
),
clean_extras AS (
    SELECT DISTINCT e.match_id, e.innings_no, e.over_id, e.ball_id,
           lower(regexp_replace(e.extra_type, '^\s+|\s+$', '', 'g')) AS extra_type,
           e.extra_runs
    FROM extra_runs e
    WHERE e.extra_runs >= 0
      AND EXISTS (SELECT 1 FROM ball_by_ball b
                  WHERE b.match_id = e.match_id AND b.innings_no = e.innings_no
                    AND b.over_id = e.over_id AND b.ball_id = e.ball_id)
)"""

# Credited dismissals as the analyses define them, on the clean tables.
CREDITED_WICKETS = "clean_wickets WHERE kind_out <> 'run out'"


def with_clean(body: str) -> str:
    """A complete statement: the clean-league subqueries, then `body`.

    `body` is either a SELECT or further subqueries followed by a SELECT, in
    which case it starts with a comma.
    """
    body = body.strip()
    joiner = "\n" if body.startswith(",") else "\n"
    return f"WITH {CLEAN_LEAGUE_CTES}{joiner}{body}"


# Reference queries of the cleaning jobs.

INGEST_MATCHES_SQL = with_clean("SELECT * FROM clean_matches")
INGEST_ROSTERS_SQL = with_clean("SELECT * FROM clean_rosters")
INGEST_DELIVERIES_SQL = with_clean("SELECT * FROM clean_deliveries")
INGEST_WICKETS_SQL = with_clean("SELECT * FROM clean_wickets")
INGEST_EXTRAS_SQL = with_clean(
    "SELECT match_id, innings_no, over_id, ball_id, extra_type, extra_runs FROM clean_extras"
)

LOAD_LEAGUE_SQL = with_clean("""
SELECT 'city' AS table_name, count(*) AS rows_read, count(*) AS rows_kept, 0 AS rows_quarantined FROM city
UNION ALL SELECT 'venue', count(*), count(*), 0 FROM venue
UNION ALL SELECT 'bowling_style', count(*), count(*), 0 FROM bowling_style
UNION ALL SELECT 'team', count(*), count(*), 0 FROM team
UNION ALL SELECT 'player', count(*), count(*), 0 FROM player
UNION ALL SELECT 'matches', (SELECT count(*) FROM matches), (SELECT count(*) FROM clean_matches),
    (SELECT count(*) FROM matches) - (SELECT count(*) FROM clean_matches)
UNION ALL SELECT 'player_match', (SELECT count(*) FROM player_match), (SELECT count(*) FROM clean_rosters),
    (SELECT count(*) FROM player_match pm LEFT JOIN matches m ON m.match_id = pm.match_id
     WHERE NOT coalesce(pm.team_id IN (m.team_1, m.team_2), false))
UNION ALL SELECT 'ball_by_ball', (SELECT count(*) FROM ball_by_ball), (SELECT count(*) FROM clean_deliveries),
    (SELECT count(*) FROM ball_by_ball b LEFT JOIN matches m ON m.match_id = b.match_id
     WHERE NOT coalesce(b.innings_no IN (1, 2) AND b.over_id BETWEEN 1 AND 20
        AND b.ball_id >= 1 AND b.runs_scored BETWEEN 0 AND 6
        AND ((b.team_batting = m.team_1 AND b.team_bowling = m.team_2)
          OR (b.team_batting = m.team_2 AND b.team_bowling = m.team_1)), false))
UNION ALL SELECT 'wicket_taken', (SELECT count(*) FROM wicket_taken), (SELECT count(*) FROM clean_wickets),
    (SELECT count(*) FROM wicket_taken w WHERE NOT EXISTS (
        SELECT 1 FROM ball_by_ball b WHERE b.match_id = w.match_id AND b.innings_no = w.innings_no
          AND b.over_id = w.over_id AND b.ball_id = w.ball_id))
UNION ALL SELECT 'extra_runs', (SELECT count(*) FROM extra_runs), (SELECT count(*) FROM clean_extras),
    (SELECT count(*) FROM extra_runs e WHERE e.extra_runs < 0 OR NOT EXISTS (
        SELECT 1 FROM ball_by_ball b WHERE b.match_id = e.match_id AND b.innings_no = e.innings_no
          AND b.over_id = e.over_id AND b.ball_id = e.ball_id))
""")
