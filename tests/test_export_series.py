"""Exports loaded in turn, with stops between and within loads."""

from __future__ import annotations

import pytest

from crowdledger import schemas
from crowdledger.operators import ingest
from crowdledger.plans import export_series
from crowdledger.plans.export_series import load_series, series_quarantine


def export(spark, *numbers):
    """Made-up answers with these numbers; every fifth has a page that is no number."""
    rows = [(n, "l2" if n % 5 == 0 else "1", "2", "4", f"name {n}", "7", "") for n in numbers]
    return spark.createDataFrame(rows, schemas.TRANSCRIPTIONS)


def loads(df):
    return {r[0]: r.load_no for r in df.collect()}


def test_every_row_keeps_the_first_load_that_held_it(spark, scratch_dir):
    exports = [export(spark, 1, 2, 3, 5), export(spark, 2, 4, 4, 5, 10), export(spark, 4, 6, 10, 11), export(spark, 2, 4, 4, 5, 10)]
    stored = load_series(spark, exports, scratch_dir)
    assert stored.count() == 6 and loads(stored) == {1: 0, 2: 0, 3: 0, 4: 1, 6: 2, 11: 2}
    rejected = series_quarantine(spark, scratch_dir, 4)
    assert rejected.count() == 2 and loads(rejected) == {5: 0, 10: 1}
    # A changed export is loaded again, and so are those after it.
    exports[1] = export(spark, 2, 6)
    assert loads(load_series(spark, exports, scratch_dir)) == {1: 0, 2: 0, 3: 0, 4: 2, 6: 1, 11: 2}


@pytest.mark.parametrize("within", [False, True])
def test_a_stopped_series_goes_on(spark, scratch_dir, monkeypatch, within):
    exports = [export(spark, 1, 2), export(spark, 2, 3), export(spark, 3, 4)]
    load, loaded = export_series.load_export, []

    def stop_at_second(spark, raw, root, number, *bounds):
        loaded.append(number)
        if number == 1 and loaded.count(1) == 1:
            if within:
                # The load's rows are written, but the journal doesn't say so; part of them is wrong.
                load(spark, raw.limit(1), root, number, *bounds)
            raise InterruptedError
        load(spark, raw, root, number, *bounds)

    monkeypatch.setattr(export_series, "load_export", stop_at_second)
    with pytest.raises(InterruptedError):
        load_series(spark, exports, scratch_dir)
    stored = load_series(spark, exports, scratch_dir)
    assert loaded == [0, 1, 1, 2]
    assert stored.count() == 4 and loads(stored) == {1: 0, 2: 0, 3: 1, 4: 2}
    assert stored.columns == [*ingest.SUBMISSION_COLUMNS, "load_no"]
