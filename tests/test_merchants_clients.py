"""Statements, pseudonyms, the merchant directory and points of purchase."""

import datetime as dt
from collections import Counter

import pytest

from cardflow.plans import clients, csv_jobs
from cardflow.schema import TABLE_COLUMNS
from cardflow.sources import tables as S
from tests.oracle import assert_same_rows, duck


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_statements_match_reference_sql(spark, folder):
    want = [(*r[:-1], [tuple(x.values()) if isinstance(x, dict) else x for x in r[-1]]) for r in duck(folder).execute(clients.MONTHLY_STATEMENTS_SQL).fetchall()]
    assert_same_rows(clients.client_monthly_statements(spark, folder).collect(), want)


def test_pseudonyms_keep_who_is_who(spark, odd):
    rows = S.stored(spark, odd).select(*TABLE_COLUMNS)
    # Made-up secrets.
    one, again, other = (clients.pseudonymised(rows, s).select("id", "client_id", "card_id").toPandas().set_index("id") for s in ("a", "a", "b"))
    given = rows.select("id", "client_id", "card_id").toPandas().set_index("id")
    assert one.equals(again) and not set(one["card_id"].dropna()) & set(other["card_id"].dropna())
    for c in ("client_id", "card_id"):
        pairs = set(zip(given[c].fillna(""), one.loc[given.index, c].fillna("")))
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all((a == "") == (b == "") for a, b in pairs if a != "" or given[c].isna().any())
    copy = clients.pseudonymised_copy(spark, odd, "not-in-the-plan")
    same = [c for c in TABLE_COLUMNS if c not in ("client_id", "card_id")]
    assert copy.select(same).exceptAll(rows.select(same)).count() == 0 and copy.count() == rows.count()
    assert "not-in-the-plan" not in clients.pseudonymised(rows, "not-in-the-plan")._jdf.queryExecution().toString()


def csv_records(spark, folder):
    """Each export row once, with its typed values and its original texts."""
    typed = {(r["src_file"], r["src_line"]): r for r in csv_jobs.normalise_csv_records(spark, folder).collect()}
    return [(typed[r["src_file"], r["src_line"]], r) for r in {(r["src_file"], r["src_line"]): r for r in S.csv_rows(spark, folder).collect()}.values()]
