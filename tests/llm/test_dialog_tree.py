"""The tree of conversation beginnings against a plain dictionary, on turns made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from pitchscope.llm.dialog_tree import prefix_tree
from pitchscope.llm.list_ranking import sums_before

SCHEMA = "conv_id long, turn int, role string, text string, depth string, k1 string"


def _plain_tree(turns, silent=()):
    talks = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text, *_ in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if conv is not None:
            talks[conv].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
        ends[tuple(talks[conv])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return Counter((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
                    hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, convs in members.items())


@pytest.mark.parametrize("most", [8192, 20])
def test_tree_equals_plain_dictionary(spark, most):
    draw = random.Random(2)
    turns = [(conv, None if turn == 0 and conv % 3 else turn, draw.choice(["user", None]), draw.choice(["hi", "", None, "日本"]), "x", "y")
             for conv in range(60) for turn in range(draw.randint(1, 5))]
    turns += [(conv, 0, "user", "the same opening", "x", "y") for conv in range(5000, 5300)]
    turns += [(7000, 1, "user", "twice", "x", "y")] * 2 + [(None, 1, "user", "nobody's", "x", "y"), (7001, 1, "user", "long " * 50_000, None, None)]
    got = prefix_tree(spark.createDataFrame(turns, SCHEMA).repartition(3), spark.range(8000, 8003).withColumnRenamed("id", "conv_id"), most)
    assert Counter(map(tuple, got.collect())) == _plain_tree(turns, range(8000, 8003))


def test_no_conversations_have_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sums_along_a_list(spark):
    order = random.Random(5).sample(range(10_000), 500)
    rows = list(zip(order, [*order[1:], None], range(500), strict=True))
    got = sums_before(spark.createDataFrame(rows, "id long, next long, weight long"), ["weight"], most=10).collect()
    assert dict(got) == {element: place * (place - 1) // 2 for place, element in enumerate(order)}
