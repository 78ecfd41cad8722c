"""How claims end, with rows that were delivered more than once."""

import datetime as dt

from reliefspark.plans.claims import claim_outcomes
from reliefspark.sources import Tables
from reliefspark.sources.tables import SCHEMAS


def _item(i, case, day, org, status="open_assigned", kind="trees"):
    return (i, case, 21, kind, status, org, None, dt.datetime(2024, 3, day), None)


ITEMS = [
    # Organisation 1 claims the job, gives it up to 2, claims it again and finishes it.
    _item(1, 1, 1, 1), _item(2, 1, 2, 1), _item(3, 1, 3, 2), _item(4, 1, 4, 1), _item(5, 1, 6, 1, "closed_completed"),
    # Two versions of the same time; the claim of 2 is the last one and still open.
    _item(6, 2, 1, None), _item(8, 2, 2, 2), _item(7, 2, 2, 1),
    # An excluded organisation, and rows without a work type.
    _item(9, 3, 1, 89), _item(10, 3, 2, 3), _item(11, 3, 3, None), _item(12, 4, 1, 3, kind=None), _item(13, 4, 2, 3, kind=None)]
EXPECTED = [(1, "one", 3, 1, 2, 0, 2.0), (2, None, 2, 0, 1, 1, None), (3, "three", 1, 0, 1, 0, None)]


def _outcomes(spark, items):
    organizations = spark.createDataFrame([(1, "one", None), (3, "three", None)], SCHEMAS["organizations"])
    return claim_outcomes(Tables(spark, None, {"organizations": organizations,
                                               "work_items": spark.createDataFrame(items, SCHEMAS["work_items"])}))


def test_rows_delivered_again_change_no_claim(spark):
    for items in (ITEMS, ITEMS + ITEMS[::-1], ITEMS + ITEMS[4:5] * 3 + ITEMS[6:7] * 2):
        assert [tuple(r) for r in _outcomes(spark, items).collect()] == EXPECTED
    assert _outcomes(spark, []).count() == 0


def test_versions_are_moved_once_to_their_job(spark, capsys):
    capsys.readouterr()
    _outcomes(spark, ITEMS).explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(worksite_id#") == 1
    assert "hashpartitioning(id#" not in plan
