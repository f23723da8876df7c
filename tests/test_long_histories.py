"""Level shifts and renamed villages, against trying everything."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from stuntlens.operators.rate_shifts import centre_rate_shifts
from stuntlens.operators.renamed_villages import renamed_village_links


def month(k):
    return dt.date(2020 + k // 12, k % 12 + 1, 1)


def best_cuts(rows):
    """The cuts of least cost among all, the fewest of equals; rows are (d, s)."""
    n, rates = len(rows), [100 * s / d for d, s in rows]
    if n < 6:
        return []
    noise = sum((rates[i] - rates[i - 1]) ** 2 / (1 / rows[i][0] + 1 / rows[i - 1][0]) for i in range(1, n)) / (n - 1)

    def cost(cuts):
        total = 3 * math.log(n) * noise * len(cuts)
        for a, b in zip([0, *cuts], [*cuts, n]):
            level = 100 * sum(s for _, s in rows[a:b]) / sum(d for d, _ in rows[a:b])
            total += sum(d * (100 * s / d - level) ** 2 for d, s in rows[a:b])
        return total

    ways = [c for k in range(n // 3) for c in combinations(range(3, n - 2), k)
            if all(b - a >= 3 for a, b in zip([0, *c], [*c, n]))]
    return list(min(ways, key=lambda c: (round(cost(c), 5), len(c))))


def test_shifts_equal_trying_all_cuts(spark):
    rng, rows, want = random.Random(8), [], {}
    for centre in range(40):
        n = rng.choice([1, 2, 5, 6, 9, 13])
        level, series = rng.uniform(0.1, 0.3), []
        for k in range(n):
            if k % 5 == 4:
                level = rng.uniform(0.05, 0.6)
            d = rng.randint(20, 400)
            series.append((float(d), float(round(d * (0.25 if centre == 0 else level + rng.gauss(0, 0.01))))))
        if centre == 1:
            series = [(100.0, 25.0)] * n  # nothing ever changes
        rows += [("R", f"C{centre}", month(2 * k), d, s, 100 * s / d) for k, (d, s) in enumerate(series)]
        rows.append(("R", f"C{centre}", month(1), 0.0, 3.0, None))
        want[f"C{centre}"] = (series, best_cuts(series))
    table = spark.createDataFrame(rows, "regency_code string, centre_clean string, period date, d double, s double, rate double")
    got = {}
    for r in centre_rate_shifts(table).orderBy("period").collect():
        got.setdefault(r.centre_clean, []).append(r)
    assert sum(len(cuts) for _, cuts in want.values()) > 10
    for centre, (series, cuts) in want.items():
        found = got.get(centre, [])
        assert [r.period for r in found] == [month(2 * k) for k in cuts]
        for r, a, b, c in zip(found, [0, *cuts], cuts, [*cuts[1:], len(series)]):
            before, after = (100 * sum(s for _, s in part) / sum(d for d, _ in part) for part in (series[a:b], series[b:c]))
            assert (r.level_before, r.level_after) == (pytest.approx(before), pytest.approx(after))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_links_equal_taking_the_closest_pair_each_time(spark):
    rng, months = random.Random(9), {}
    for regency in "AB":
        for k in (0, 1, 4):
            months[regency, k] = {"P_" + "".join(rng.choice("ab") for _ in range(rng.randint(3, 6))) for _ in range(25)}
    table = spark.createDataFrame([(r, month(k), name) for (r, k), names in months.items() for name in names],
                                  "regency_code string, period date, join_key string")
    want = set()
    for regency in "AB":
        for a, b in ((0, 1), (1, 4)):
            old, new = months[regency, a] - months[regency, b], months[regency, b] - months[regency, a]
            while pairs := sorted((distance(x, y), x, y) for x in old for y in new if distance(x, y) <= 2):
                d, x, y = pairs[0]
                want.add((regency, month(a), month(b), x, y, d))
                old, new = old - {x}, new - {y}
    links = renamed_village_links(table)
    assert links.columns == ["regency_code", "period", "next_period", "old_join_key", "new_join_key", "distance"]
    assert {tuple(r) for r in links.collect()} == want and want
    assert renamed_village_links(table.limit(0)).count() == 0
