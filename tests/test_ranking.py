from collections import Counter

import pytest

from chronoframe.operators import ranking


@pytest.mark.parametrize("rows_per_task,cells", [(500_000, 2_000_000), (7, 40)])
def test_interval_ranking_equals_counting_every_window(spark, monkeypatch, rows_per_task, cells):
    monkeypatch.setattr(ranking, "CELLS", cells)
    rows = [(None if i % 11 == 0 else f"p{i % 5}", i % 7, i * i % 90 - 40, 1 + i % 3) for i in range(400)]
    rows = [(p, a, lo, lo + 1 + (i * 5) % 12, w) for i, (p, a, lo, w) in enumerate(rows)]
    rows.append(("p1", 1, 10_000_000, 10_000_003, 2))  # one stray time far from all others
    counts = Counter()
    for p, a, lo, hi, w in rows:
        for m in range(lo, hi):
            counts[m, p, a] += w
    want = set()
    for m in {k[0] for k in counts}:
        here = sorted((-c, p is not None, p or "", a) for (x, p, a), c in counts.items() if x == m)[:3]
        want |= {(m, r, p if known else None, a, -c) for r, (c, known, p, a) in enumerate(here, 1)}
    frame = spark.createDataFrame(rows, "province string, ad int, m_from long, m_to long, w long")
    found = ranking.interval_top_n(frame, ["province", "ad"], 3, block=12, rows_per_task=rows_per_task).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_interval_ranking_of_nothing(spark):
    frame = spark.createDataFrame([], "item long, m_from long, m_to long, w long")
    assert ranking.interval_top_n(frame, ["item"], 3, block=12).count() == 0
