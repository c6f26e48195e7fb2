"""Circles of friends."""

from __future__ import annotations

from itertools import combinations

import pytest

from dinerank import operators as op
from dinerank.operators import circles
from dinerank.plans import production
from tests.oracle import compare


@pytest.mark.parametrize("tables_name", ["sf01", "odd"])
def test_circles_match_sql(spark, request, tables_name):
    tables_dir = request.getfixturevalue(tables_name)
    problem = compare(production.friend_communities(spark, tables_dir), tables_dir, circles.FRIEND_COMMUNITIES_SQL)
    assert problem is None, problem


def test_groups_that_know_each_other_are_found(spark):
    groups = ["abcd", "efghi", "jk"]
    friends = {p: [] for group in groups for p in group} | {"z": ["z", None]}
    for group in groups:
        for p, q in combinations(group, 2):
            friends[p] += [q, q]
    friends["a"] += ["e", "new"]          # a single friendship between two circles
    users = spark.createDataFrame([(p, f) for p, f in friends.items()] + [("y", None)], "user_id string, friends array<string>")
    found = {r.user_id: (r.community, r.n_members) for r in op.friend_communities(users).collect()}
    expected = {p: (group[0], len(group)) for group in groups[:2] for p in group}
    assert found == expected | {p: (p, 1) for p in ("j", "k", "z", "y", "new")}
    assert op.friend_communities(users.limit(0)).count() == 0
