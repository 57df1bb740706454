"""Row numbers in a sorted order, spread over tasks."""

from __future__ import annotations

from dwellstat.operators.ranking import number_rows


def test_positions_follow_the_order_in_every_group(spark):
    rows = [(g, i * 7 % 101, f"x{i}") for i in range(101) for g in ("a", "b", None) if g != "b" or i % 3 == 0]
    frame = spark.createDataFrame(rows, "g string, v int, extra string").repartition(5)
    found = number_rows(frame, ["g"], ["v"]).collect()
    assert len(found) == len(rows)
    for group in ("a", "b", None):
        mine = sorted((r for r in found if r.g == group), key=lambda r: r.v)
        assert [r.position for r in mine] == list(range(len(mine))) and {r["size"] for r in mine} == {len(mine)}
    assert number_rows(frame.limit(0), ["g"], ["v"]).count() == 0
