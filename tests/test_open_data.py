"""Open data shows no small group and loses no vote that it can show."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tallyspark.operators.facts import vote_facts
from tallyspark.plans.extracts import open_data
from tallyspark.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("least", [10, 40])
def test_groups_join_until_they_are_large_enough(spark, data_root, folder, least):
    t = load_tables(spark, f"{data_root}/{folder}")
    days = defaultdict(lambda: defaultdict(Counter))
    for r in vote_facts(t.votes, t.sessions, t.classes).collect():
        if r.date and r.vote in ("Gut", "Mittel", "Schlecht"):
            days[r.school_id, r.date][r.class_name][r.vote] += 1
    expected = Counter()
    for day, groups in days.items():
        left = sorted(groups, key=lambda c: (groups[c].total(), c or ""))
        together, names = Counter(), 0
        while left and (groups[left[0]].total() < least or 0 < together.total() < least):
            together += groups[left.pop(0)]
            names += 1
        shown = [(c, 1, groups[c]) for c in left] + ([(None, names, together)] if together.total() >= least else [])
        for name, n, votes in shown:
            expected[(*day, name, n, votes["Gut"], votes["Mittel"], votes["Schlecht"], votes.total())] += 1
    assert expected and Counter(map(tuple, open_data(t, least).collect())) == expected
