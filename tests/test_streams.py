from collections import defaultdict

import pytest

from cardflow.functions.messages import decode_messages
from cardflow.plans import topic_jobs
from cardflow.schema import TABLE_COLUMNS
from cardflow.sources import tables as S


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def ingested(spark, odd):
    return topic_jobs.stream_ingest_messages(spark, odd).cache()


def test_micro_batches_obey_their_laws(spark, odd, ingested):
    log = topic_jobs.micro_batch_row_counts(spark, odd).collect()
    ids = sorted(r.batch_id for r in log)
    assert ids == list(range(len(ids)))
    assert all(1 <= r.messages_read <= 1000 and r.messages_read == r.rows_stored + r.rows_rejected for r in log)
    assert sum(r.messages_read for r in log) == S.messages(spark, odd).count()
    # Cut into batches, only ids whose storable copies differ may change hands.
    assert abs(sum(r.rows_stored for r in log) - ingested.count()) <= ingested.count() * 0.01 + 5


def test_restart_recovers_every_row_once(spark, odd):
    got = topic_jobs.stream_restart_recovery(spark, odd)
    assert got.select("id").distinct().count() == got.count()
    run = topic_jobs.IngestRun(spark, odd, "uninterrupted")
    run.stage_topic(topic_jobs.MAX_BATCH_MESSAGES)
    run.run(max_files_per_trigger=1)
    cols = [c for c in TABLE_COLUMNS if c != "processing_timestamp"]
    assert same(got.select(*cols), run.stored().select(*cols))
    # Rejects hold each rejected message once.
    rej = run.rejects.read()
    assert rej.select("partition", "offset").distinct().count() == rej.count()


def test_error_policies(spark, odd):
    out = topic_jobs.stream_batch_error_policy(spark, odd).collect()
    raise_rows = [r for r in out if r.policy == "raise"]
    skip_rows = [r for r in out if r.policy == "skip"]
    assert all(r.query_stopped for r in raise_rows) and all(r.status == "written" for r in raise_rows)
    assert [r.batch_id for r in skip_rows if r.status == "skipped"] == [1]
    assert not any(r.query_stopped for r in skip_rows)


def test_jdbc_mirror_equals_ingest(spark, odd, ingested):
    got = topic_jobs.jdbc_sink_append(spark, odd)
    assert same(got.select(*TABLE_COLUMNS), ingested.select(*TABLE_COLUMNS))
