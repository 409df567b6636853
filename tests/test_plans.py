from cardflow.plans import analytics, csv_jobs, lookups, topic_jobs


def explained(df) -> str:
    import io
    from contextlib import redirect_stdout

    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_time_range_scan_prunes_chunks(spark, small):
    text = explained(lookups.time_range_scan(spark, small))
    assert "PartitionFilters: [isnotnull(chunk_start" in text and "chunk_start#" in text
    assert "LessThan(date" in text


def test_lookups_push_filters_to_the_scan(spark, small):
    assert "EqualTo(client_id,4401)" in explained(lookups.lookup_by_client(spark, small)) or \
        "In(client_id" in explained(lookups.lookup_by_client(spark, small))
    assert "merchant_id" in explained(lookups.lookup_by_merchant(spark, small)).split("PushedFilters")[1]


def test_reports_read_only_needed_columns(spark, small):
    text = explained(analytics.hourly_volume(spark, small))
    schema = text.split("ReadSchema: ")[1].splitlines()[0]
    assert "client_id" not in schema and "amount" in schema


def test_core_paths_stay_in_the_jvm(spark, small):
    for df in (
        csv_jobs.normalise_csv_records(spark, small),
        csv_jobs.validation_report(spark, small),
        topic_jobs.decode_messages(spark, small),
        topic_jobs.topic_reconciliation(spark, small),
    ):
        text = explained(df)
        assert "EvalPython" not in text and "PythonUDF" not in text
