"""Current values and their changes. The lines of the small case are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from kvbatch.plans import current_values
from kvbatch.sources.workspace import fresh_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_changes_match_the_statement(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(current_values.value_changes(spark, base), base, current_values.VALUE_CHANGES_SQL)


def test_changes_bring_a_copy_up_to_date(spark):
    def lines(day, landed, *texts):
        at = dt.datetime(2026, 11, landed, tzinfo=dt.timezone.utc)
        rows = [(f"/in/dt=2026-11-{day:02}/f", 10 * i, text, at) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "path string, offset long, line string, landed timestamp")

    root = fresh_dir(spark, "t-values")
    copy: dict[int, str] = {}

    def follow(batch):
        changes = {r.key: (r.old_value, r.new_value) for r in current_values.update_values(spark, root, batch).collect()}
        assert all(copy.get(key) == old for key, (old, _) in changes.items())
        copy.update({key: new for key, (_, new) in changes.items()})
        assert copy == {r.key: r.value for r in current_values.current_values(spark, root).collect()}
        return changes

    assert follow(lines(5, 5, "1\ta", "2\tb", "3", "x\tno integer")) == {1: (None, "a"), 2: (None, "b"), 3: (None, "")}
    assert follow(lines(6, 6, "1\ta", "2\tc", "+4\td")) == {2: ("b", "c"), 4: (None, "d")}
    assert follow(lines(6, 6, "1\ta", "2\tc", "+4\td")) == {}
    assert follow(lines(4, 9, "1\tlate", "2\tlate")) == {}
    assert follow(lines(6, 9, "2\t")) == {2: ("c", "")}
    assert follow(lines(6, 9).limit(0)) == {}
