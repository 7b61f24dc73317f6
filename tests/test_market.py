"""Market views on small hand-built tables, including repeats, revisions and nulls."""

import datetime as dt

import pytest

from pitchscope.plans.market import (agent_shares, net_spend, prone_players, squad_values,
                                     value_trajectories)

DAY = 86400


def _unix(y, m, d):
    return int(dt.datetime(y, m, d, tzinfo=dt.timezone.utc).timestamp())


def test_value_trajectory_takes_last_value_before_each_horizon(spark):
    rows = [
        (1, _unix(2024, 2, 29), 10.0),   # leap day: one year back is 2023-02-28
        (1, _unix(2024, 2, 29), 12.0),   # same-day re-valuation: the larger value wins
        (1, _unix(2023, 2, 28), 8.0),    # exactly on the 1-year bound
        (1, _unix(2023, 3, 1), 9.0),     # one day too late for the 1-year bound
        (1, _unix(2021, 1, 1), 0.0),     # 3-year value of 0: no percentage
        (1, _unix(2021, 1, 1), 0.0),     # exact repeat
        (1, None, 50.0),
        (2, _unix(2020, 6, 1), 5.0),     # only one valuation: no earlier values
        (3, _unix(2020, 6, 1), None),    # no usable valuation at all
        (None, _unix(2020, 6, 1), 1.0),
    ]
    df = spark.createDataFrame(rows, "player_id bigint, date_unix bigint, value double")
    got = {r.player_id: r for r in value_trajectories(df).collect()}
    assert set(got) == {1, 2}
    p1 = got[1]
    assert p1.latest_date == dt.date(2024, 2, 29) and p1.latest_value == 12.0
    assert (p1.value_1y, p1.change_1y, p1.pct_change_1y) == (8.0, 4.0, 0.5)
    assert (p1.value_3y, p1.change_3y, p1.pct_change_3y) == (0.0, 12.0, None)
    assert (p1.value_5y, p1.change_5y, p1.pct_change_5y) == (None, None, None)
    p2 = got[2]
    assert p2.latest_value == 5.0 and p2.value_1y is None and p2.change_5y is None


def test_net_spend_uses_latest_revision_and_both_ends(spark):
    ddl = ("player_id bigint, season_name string, transfer_date date, from_team_id bigint, "
           "from_team_name string, to_team_id bigint, to_team_name string, transfer_type string, "
           "value_at_transfer double, transfer_fee string, scraped_at timestamp_ntz")
    t0, t1 = dt.datetime(2024, 8, 1), dt.datetime(2025, 1, 1)
    rows = [
        (1, "24/25", dt.date(2024, 7, 1), 10, "A", 20, "B", "Transfer", None, "€1.00m", t0),
        (1, "24/25", dt.date(2024, 7, 1), 10, "A", 20, "B", "Transfer", None, "€1.50m", t1),  # revision
        (1, "24/25", dt.date(2024, 7, 1), 10, "A", 20, "B", "Transfer", None, "€1.50m", t1),  # repeat
        (2, "24/25", dt.date(2025, 1, 10), 20, "B", 10, "A", "Loan", None, "loan fee:€300k", t1),
        (3, "24/25", dt.date(2024, 8, 1), 30, "C", 20, "B", "Transfer", None, "free transfer", t0),
        (4, "24/25", dt.date(2024, 8, 1), None, None, 20, "B", "Transfer", None, "€50k", t0),
        (5, None, None, 10, "A", 20, "B", "Transfer", None, "€9.00m", t0),  # undated: no season
        (6, "27/28", dt.date(2027, 8, 1), 10, "A", 20, "B", "Transfer", None, "€9.00m", t0),
    ]
    df = spark.createDataFrame(rows, ddl)
    got = {(r.club_id, r.season_year): r for r in net_spend(df).collect()}
    assert set(got) == {(10, 2025), (20, 2025)}
    b = got[(20, 2025)]
    # 1.5m and 50k paid (the undated, the free and the future moves do not count); 300k received.
    assert (b.fees_paid, b.fees_received, b.paid_moves, b.sold_moves) == (1550000.0, 300000.0, 2, 1)
    assert b.net_spend == pytest.approx(1250000.0)
    a = got[(10, 2025)]
    assert (a.fees_paid, a.fees_received, a.net_spend) == (300000.0, 1500000.0, -1200000.0)


def test_prone_players_above_exact_quantile(spark):
    ddl = ("player_id bigint, season_name string, injury_reason string, from_date date, "
           "end_date date, days_missed double, games_missed double")
    rows = [(p, "24/25", "knee", None, None, float(p * 10), 1.0) for p in range(1, 21)]
    rows += [
        (20, "25/26", "ankle", None, None, None, None),   # ongoing: adds an injury, no days
        (19, "20/21", "knee", None, None, 500.0, 5.0),    # outside the last three seasons
        (None, "24/25", "knee", None, None, 900.0, 9.0),  # no player
        (21, "junk", "knee", None, None, 900.0, 9.0),     # unparsable season
    ]
    df = spark.createDataFrame(rows, ddl)
    got = prone_players(df).collect()
    # Day totals 10..200: the 95th percentile interpolates to 190.5.
    assert [(r.player_id, r.injuries, r.days_missed) for r in got] == [(20, 2, 200.0)]
    assert got[0].days_threshold == pytest.approx(190.5)


def test_agent_shares_split_by_league(spark):
    profiles = spark.createDataFrame([
        (1, " Big\u00a0Agency ", 10),   # made-up agency name with a no-break space
        (2, "Big Agency", 10),
        (3, "Small", 10),
        (4, "Big Agency", 20),           # club listed in two leagues
        (5, None, 10),                   # no agent
        (6, "Small", None),              # no club
        (7, "   ", 10),                  # blank agent
        (8, "Small", 99),                # club without a listing
    ], "player_id bigint, player_agent_name string, current_club_id bigint")
    values = spark.createDataFrame([
        (1, 100, 5.0), (1, 200, 7.0), (2, 100, 3.0), (3, 100, None), (4, 50, 10.0),
    ], "player_id bigint, date_unix bigint, value double")
    teams = spark.createDataFrame([
        (10, "League A"), (20, "League A"), (20, "League B"), (20, "League B"), (30, None),
    ], "club_id bigint, competition_name string")
    got = {(r.league, r.player_agent_name): r for r in agent_shares(profiles, values, teams).collect()}
    assert set(got) == {("League A", "Big Agency"), ("League A", "Small"), ("League B", "Big Agency")}
    big = got[("League A", "Big Agency")]
    # Players 1 (latest 7), 2 (3) and 4 (10) in League A; Small's player has no value.
    assert (big.players, big.league_players, big.market_value, big.league_market_value) == (3, 4, 20.0, 20.0)
    assert big.player_share == 0.75 and big.value_share == 1.0
    small = got[("League A", "Small")]
    assert (small.players, small.market_value, small.value_share) == (1, 0.0, 0.0)
    b = got[("League B", "Big Agency")]
    assert (b.players, b.player_share, b.value_share) == (1, 1.0, 1.0)


def test_squad_values_count_every_registered_player(spark):
    profiles = spark.createDataFrame([
        (1, 10), (2, 10), (3, 10), (4, 20), (5, None), (6, 30),
    ], "player_id bigint, current_club_id bigint")
    values = spark.createDataFrame([
        (1, 100, 5.0), (1, 200, 7.0), (2, 100, 3.0), (2, 100, 3.0), (3, 100, None), (5, 100, 9.0),
    ], "player_id bigint, date_unix bigint, value double")
    teams = spark.createDataFrame([
        (10, " FC\u00a0North "), (10, "FC North"), (20, "   "),   # made-up club names
    ], "club_id bigint, club_name string")
    got = {r.club_id: r for r in squad_values(profiles, values, teams).collect()}
    assert set(got) == {10, 20, 30}
    a = got[10]
    assert (a.club_name, a.players, a.valued_players, a.squad_value, a.mean_value) == \
        ("FC North", 3, 2, 10.0, 5.0)
    b = got[20]
    assert (b.club_name, b.players, b.valued_players, b.squad_value, b.mean_value) == \
        (None, 1, 0, 0.0, None)
    assert got[30].club_name is None and got[30].players == 1
