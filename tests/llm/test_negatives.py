"""Hard negatives equal a search that scores every row for every anchor, over made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import negatives

COLUMNS = "vec_id long, label int, embedding array<float>, rank string, slot int"


def plain(rows, every):
    whole = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            value = (label, [math.floor(256 * x) for x in vector])
            whole[i] = min(whole.get(i, value), value)
    found = []
    for i, (label, vector) in whole.items():
        if i % every == 0:
            order = sorted((-sum(a * b for a, b in zip(vector, w)), j, other) for j, (other, w) in whole.items())
            for score, j, _ in [x for x in order if x[2] == label and x[1] != i][:5]:
                near = [x for x in order if x[2] != label and 30 * -score <= 100 * -x[0] <= 90 * -score][:10]
                found += [(i, j, k + 1, n, -score, -s) for k, (s, n, _) in enumerate(near)]
    return sorted(found)


def made_up(seed, n, labels, levels):
    rng = random.Random(seed)
    rows = [(k, rng.randrange(labels), [rng.randint(-levels, levels) / levels for _ in range(4)], "x", 1) for k in range(n)]
    return rows + [(None, 1, [1.0] * 4, "x", 1), (n, None, [1.0] * 4, "x", 1), (n + 1, 1, None, "x", 1), (n + 2, 1, [1.0, None, 1.0, 1.0], "x", 1),
                   (n + 3, 0, [1.0, math.nan, 1.0, 1.0], "x", 1), (n + 4, 0, [math.inf] * 4, "x", 1), (n + 5, 0, [], "x", 1), (n + 6, 0, [1.0, 1.0], "x", 1), rows[0], (10, 0, [0.5] * 4, "x", 1)]


@pytest.mark.parametrize("labels,levels", [(3, 50), (2, 1), (60, 3)])
def test_equals_scoring_every_row(spark, monkeypatch, labels, levels):
    # Small parts, so that anchors travel in several of them.
    monkeypatch.setattr(negatives, "SHARED_ANCHORS", 12)
    rows = made_up(labels, 300, labels, levels)
    got = negatives.hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, 10)


def test_without_anchors_there_are_no_rows(spark):
    rows = spark.createDataFrame(made_up(1, 20, 2, 3), COLUMNS)
    assert negatives.hard_negatives(rows, F.col("vec_id") < 0).count() == 0
    assert negatives.hard_negatives(rows.limit(0), F.lit(True)).count() == 0
