"""Store, record-keeping and plan-detail jobs compared with independently
written SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from sql_rows import assert_matches_sql, duck_for
from loamlens.plans import records_sql as S


MORE = [
    ("list_states", "list_states", "LIST_STATES_SQL"),
    ("list_crops", "list_crops", "LIST_CROPS_SQL"),
    ("export_district_summary_csv", "export_district_summary_csv", "EXPORT_DISTRICT_SUMMARY_CSV_SQL"),
    ("load_reference_tables", "load_reference_tables", "LOAD_REFERENCE_TABLES_SQL"),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_listing_and_export_match(spark, sf001, odd, duck, name, job, sql):
    from loamlens.plans import io as IO
    from loamlens.plans import listing

    fn = getattr(listing, job, None) or getattr(IO, job)
    assert_matches_sql(fn(spark, sf001), duck, getattr(S, sql))
    assert_matches_sql(fn(spark, odd), duck_for(odd), getattr(S, sql))
