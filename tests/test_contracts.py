"""Contract and loan views on small tables made up for the tests."""

import datetime as dt

from pitchscope.plans.contracts import expiring_contracts, loan_returns


def test_expiring_contracts_keep_both_end_days_and_sum_per_club(spark):
    ddl = ("player_id bigint, player_name string, current_club_id bigint, current_club_name string, "
           "player_agent_name string, contract_expires date")
    profiles = spark.createDataFrame([
        (1, "A", 10, "FC  North ", " ", dt.date(2025, 3, 1)),        # today
        (2, "B", 10, "FC North", "Agency", dt.date(2026, 3, 1)),          # a year later
        (3, "C", 10, "FC North", None, dt.date(2026, 3, 2)),              # a day too late
        (4, "D", 10, "FC North", None, dt.date(2025, 2, 28)),             # over
        (5, "E", 11, "FC North", None, dt.date(2025, 6, 30)),             # same name, another club
        (6, "F", None, None, None, dt.date(2025, 6, 30)),
        (7, "G", 10, "FC North", None, None)], ddl)
    values = spark.createDataFrame([(1, 100, 5.0), (1, 200, 7.0), (1, 300, None), (2, 100, 1.5), (3, 100, 9.0)],
                                   "player_id bigint, date_unix bigint, value double")
    got = {r.player_id: r for r in expiring_contracts(profiles, values, dt.date(2025, 3, 1)).collect()}
    assert set(got) == {1, 2, 5, 6}
    assert (got[1].club_name, got[1].agent_name, got[1].market_value) == ("FC North", None, 7.0)
    assert (got[1].club_players, got[1].club_value) == (got[2].club_players, got[2].club_value) == (2, 8.5)
    assert (got[5].club_players, got[5].market_value, got[5].club_value) == (1, None, 0.0)
    assert (got[6].club_id, got[6].club_players) == (None, 1)
    assert expiring_contracts(profiles, values, None).isEmpty()


def test_a_loan_returns_only_by_a_later_move_between_the_same_clubs(spark):
    day = dt.date(2024, 8, 1)
    moves = spark.createDataFrame([
        (1, day, 10, 20, "Loan"), (1, day, 10, 20, "Loan"),               # a repeat counts once
        (1, dt.date(2025, 1, 5), 10, 20, "Loan"),                         # both end with one move
        (1, dt.date(2027, 6, 30), 20, 10, "End of loan"),                 # ends after the last season count too
        (2, day, 10, 20, "Loan"), (2, day, 20, 10, "End of loan"),        # the same day is not later
        (3, day, 10, 20, "Loan"), (3, dt.date(2025, 6, 30), 20, 30, "End of loan"),
        (4, None, 10, 20, "Loan"), (5, dt.date(2026, 8, 1), 10, 20, "Loan"), (6, day, 99, 20, "Loan"),
        (7, day, 10, 20, "loan transfer")],
        "player_id bigint, transfer_date date, from_team_id bigint, to_team_id bigint, transfer_type string")
    teams = spark.createDataFrame([(10, "Lower  League"), (10, "Lower League"), (10, "Cup"), (99, None)],
                                  "club_id bigint, competition_name string")
    got = {(r.league, r.season_id): (r.loans, r.returned, r.return_rate) for r in loan_returns(moves, teams).collect()}
    assert got == {(league, 2025): (4, 2, 0.5) for league in ("Cup", "Lower League")}
