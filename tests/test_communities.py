"""Communities against a plain greedy grouping on the driver."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from pitchscope.operators.communities import find_communities
from pitchscope.plans.agent_network import agent_communities, agent_links


def _modularity(links, community):
    """From links (a, b, weight) in both directions."""
    twice = sum(w for *_, w in links)
    inside, degree = Counter(), Counter()
    for a, b, w in links:
        degree[community[a]] += w
        inside[community[a]] += w * (community[a] == community[b])
    return sum(inside[c] / twice - (d / twice) ** 2 for c, d in degree.items()) if twice else 0.0


def _greedy(links):
    """Move single nodes, then whole communities, to the best neighbouring community until nothing gains."""
    twice, community = sum(w for *_, w in links), {a: a for a, *_ in links}
    while True:
        near, degree = defaultdict(Counter), Counter()
        for a, b, w in links:
            degree[community[a]] += w
            near[community[a]][community[b]] += w
        group, total, moved, ever = {c: c for c in degree}, Counter(degree), True, False
        while moved:
            moved = False
            for c in sorted(degree):
                to = Counter()
                for other, w in near[c].items():
                    to[group[other]] += w * (other != c)
                total[group[c]] -= degree[c]
                gain = lambda g: to[g] - total[g] * degree[c] / twice
                best = max(sorted(to), key=gain, default=group[c])
                if gain(best) > gain(group[c]) + 1e-9:
                    group[c], moved, ever = best, True, True
                total[group[c]] += degree[c]
        community = {a: group[c] for a, c in community.items()}
        if not ever:
            return community


@pytest.fixture(scope="module")
def clubs(spark):
    # Agents made up for the test: eight circles that mostly share clubs of their own, and one agent alone.
    draw = np.random.default_rng(12)
    rows = {(f"agent {a}", int(club if draw.random() < 0.85 else draw.integers(0, 120)))
            for a in range(160) for club in draw.integers(a % 8 * 15, a % 8 * 15 + 15, 5)}
    return spark.createDataFrame(sorted(rows | {("alone", 500)}), "agent_name string, club_id int")


@pytest.mark.parametrize("block_links", [10**6, 700])
def test_modularity_comes_near_greedy_grouping(clubs, block_links):
    links = agent_links(clubs)
    rows = [tuple(r) for r in links.collect()]
    found, modularity = find_communities(links, block_links)
    community = dict(map(tuple, found.collect()))
    assert community.keys() == {a for a, *_ in rows}
    assert modularity == pytest.approx(_modularity(rows, community))
    assert modularity >= 0.95 * _modularity(rows, _greedy(rows))


def test_no_links_no_communities(clubs):
    found, modularity = find_communities(agent_links(clubs.where("agent_name = 'alone'")))
    assert found.isEmpty() and modularity == 0


def test_agent_communities_are_numbered_by_size(spark, data_dir):
    rows = agent_communities(spark, f"{data_dir}/sf0.001").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["community_id"]].append(r["agent_name"])
    assert all(r["members"] == len(groups[r["community_id"]]) and (r["links"] > 0 or r["members"] == 1) for r in rows)
    assert sorted(groups) == list(range(1, len(groups) + 1))
    order = [(-len(names), min(names)) for _, names in sorted(groups.items())]
    assert order == sorted(order) and len({r["modularity"] for r in rows}) == 1 and rows[0]["modularity"] > 0.3
