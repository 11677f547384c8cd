"""Event effects and drop investigations against reference SQL and hand-worked rows."""

import datetime as dt

import pytest

from feedpulse.operators.impact import drop_by_group
from feedpulse.plans import impact as jobs

from conftest import assert_same


@pytest.mark.parametrize("job,sql", [(jobs.campaign_effect, jobs.CAMPAIGN_EFFECT_SQL),
                                     (jobs.drop_investigation, jobs.DROP_INVESTIGATION_SQL)],
                         ids=["campaign_effect", "drop_investigation"])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_drop_over_midnight(spark):
    """Made-up users: two on each earlier night, none on the night in question."""
    start = dt.datetime(2026, 3, 10, 23)
    nights = [(user, start - dt.timedelta(days=ago) + dt.timedelta(hours=user)) for ago in (1, 2, 3) for user in (0, 1)]
    outside = [(7, start - dt.timedelta(seconds=1)), (8, start + dt.timedelta(hours=2))]
    rows = [(user, time, 1, 30, "iOS", "ads", None, "") for user, time in nights + outside]
    events = spark.createDataFrame(rows, "user_id long, time timestamp_ntz, gender int, age int, os string, source string, "
                                         "country string, city string")
    found = {r.dimension: r for r in drop_by_group(events, start, start + dt.timedelta(hours=2), 3, 4.0).collect()}
    assert len(found) == 7 and found["country"].value is None
    assert (found["all"].users, found["all"].expected, found["all"].status, found["all"].loss_share) == (0, 2.0, "below", 1.0)
