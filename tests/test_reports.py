import pytest

from cardflow.plans import analytics, csv_jobs, lookups
from cardflow.plans.reference_sql import BY_QUERY
from tests.oracle import assert_same_rows, duck

JOBS = {
    **{name: getattr(analytics, name) for name in dir(analytics) if name in BY_QUERY},
    **{name: getattr(lookups, name) for name in dir(lookups) if name in BY_QUERY},
    "parse_use_chip": csv_jobs.parse_use_chip,
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    got = JOBS[name](spark, folder).collect()
    want = duck(folder).execute(BY_QUERY[name]).fetchall()
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_partition_summary_matches_reference_sql(spark, request, which):
    from cardflow.plans import topic_jobs
    from cardflow.plans.reference_sql import MESSAGE_PARTITION_COUNTS, MESSAGE_REPEATED_PAYLOADS

    folder = request.getfixturevalue(which)
    got = topic_jobs.message_partition_summary(spark, folder)
    con = duck(folder)
    assert_same_rows(got.select("partition", "messages", "min_offset", "max_offset", "offset_gaps").collect(),
                     con.execute(MESSAGE_PARTITION_COUNTS).fetchall())
    assert_same_rows(got.select("partition", "duplicate_payloads").collect(),
                     con.execute(MESSAGE_REPEATED_PAYLOADS).fetchall())
