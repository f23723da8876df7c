"""Published counts: no small one can be worked out, and none is hidden without need."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stuntlens.operators import suppression

FACTS = ("period date, regency_code string, puskesmas string, desa string, "
         "jumlah_stunting double, jumlah_kurang_gizi double, jumlah_wasting double")


def computable(cells, hidden):
    """Those of the hidden cells whose value follows from the shown ones: cells are tuples of names from
    the top down, and each total equals the sum of the cells one name longer."""
    order = {cell: k for k, cell in enumerate(sorted(hidden))}
    rows = []
    for total in {cell[:-1] for cell in cells if cell}:
        row = np.zeros(len(order))
        for cell in cells:
            if cell in order and (cell == total or cell and cell[:-1] == total):
                row[order[cell]] = 1 if cell == total else -1
        rows.append(row)
    rank = np.linalg.matrix_rank(rows)
    return {cell for cell, k in order.items() if np.linalg.matrix_rank([*rows, np.eye(len(order))[k]]) == rank}


def test_small_counts_stay_hidden_and_no_others_without_need(spark):
    rng, month, rows = random.Random(4), dt.date(2024, 1, 1), []
    months = [dt.date(2024, m, 1) for m in range(1, 9)]
    for month in months:
        for regency in range(rng.randint(1, 4)):
            for centre in range(rng.randint(1, 3)):
                for village in range(rng.randint(1, 4)):
                    counts = [float(rng.choice([0, 1, 3, 4, 5, 8, 20, 60, -2])) for _ in range(3)]
                    rows.append((month, f"R{regency}", f" c{centre} ", f"v{village}", *counts))
    published = suppression.hide_small_counts(spark.createDataFrame(rows, FACTS))
    tables, extra = {}, 0
    for r in published.collect():
        cell = tuple(x for x in (r.regency_code, r.centre_clean, r.village_clean) if x is not None)
        assert r.level == suppression.LEVELS[len(cell)]
        assert tables.setdefault((r.period, r.measure), {}).setdefault(cell, r.value) == r.value
    assert len(tables) == 3 * len(months)
    for (month, measure), values in tables.items():
        true = {cell: sum(row[4 + list(suppression.MEASURES).index(measure)] for row in rows if row[0] == month
                          and (row[1], row[2].strip().upper(), row[3].upper())[:len(cell)] == cell) for cell in values}
        hidden = {cell for cell, value in values.items() if value is None}
        small = {cell for cell, value in true.items() if 0 < abs(value) < 5}
        assert all(values[cell] == true[cell] for cell in set(values) - hidden) and small <= hidden
        if hidden:
            assert not small & computable(values, hidden)
        for cell in hidden - small:
            extra += 1
            assert small & computable(values, hidden - {cell})
    assert extra > 10
    assert suppression.revealing_groups(published).count() == 0


def test_leaks_are_found(spark):
    month = dt.date(2024, 1, 1)
    facts = spark.createDataFrame([(month, "R", "C", v, n, 9.0, 9.0) for v, n in (("A", 2.0), ("B", 7.0), ("D", 30.0))], FACTS)
    safe = suppression.hide_small_counts(facts)
    assert {r.village_clean for r in safe.where("value IS NULL").collect()} == {"A", "B"}
    leaking = safe.withColumn("value", F.expr("if(village_clean = 'B' AND measure = 'stunting', 7D, value)"))
    assert [(r.level, r.centre_clean) for r in suppression.revealing_groups(leaking).collect()] == [("centre", "C")]
    assert suppression.revealing_groups(safe.na.fill({"value": 2.0})).count() == 2
    assert suppression.hide_small_counts(facts.limit(0)).count() == 0
