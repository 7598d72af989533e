"""Regional statistics jobs compared with independently written SQL."""

from __future__ import annotations

import pytest
from sql_rows import assert_matches_sql, rows_of

from loamlens.plans import regional as P
from loamlens.plans import regional_sql as S

CASES = [
    ("district_stats", P.district_stats, S.DISTRICT_STATS_SQL),
    ("district_stats_by_id", P.district_stats_by_id, S.DISTRICT_STATS_BY_ID_SQL),
    ("key_metrics", P.key_metrics, S.KEY_METRICS_SQL),
    ("state_distribution", P.state_distribution, S.STATE_DISTRIBUTION_SQL),
    ("district_summary", P.district_summary, S.DISTRICT_SUMMARY_SQL),
    ("publish_state_stats", P.publish_state_stats, S.PUBLISH_STATE_STATS_SQL),
    ("state_npk_bands", P.state_npk_bands, S.STATE_NPK_BANDS_SQL),
    ("regional_tests", P.regional_tests, S.REGIONAL_TESTS_SQL),
    ("monthly_npk_trends", P.monthly_npk_trends, S.MONTHLY_NPK_TRENDS_SQL),
    ("status_shares", P.status_shares, S.STATUS_SHARES_SQL),
    ("coverage_growth", P.coverage_growth, S.COVERAGE_GROWTH_SQL),
    ("farms_due_for_retest", P.farms_due_for_retest, S.FARMS_DUE_FOR_RETEST_SQL),
    ("filter_state", P.filter_state, S.FILTER_STATE_SQL),
    ("district_year_trends", P.district_year_trends, S.DISTRICT_YEAR_TRENDS_SQL),
    ("district_trend_breaks", P.district_trend_breaks, S.DISTRICT_TREND_BREAKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, name, job, sql):
    assert_matches_sql(job(spark, sf001), duck, sql)


def test_odd_tables_match(spark, odd):
    from sql_rows import duck_for

    con = duck_for(odd)
    for _, job, sql in CASES:
        assert_matches_sql(job(spark, odd), con, sql)


def test_state_filter_and_unknown_state(spark, sf001):
    full = {r["state_name"]: r for r in P.publish_state_stats(spark, sf001).collect()}
    some = next(iter(full))
    one = P.publish_state_stats(spark, sf001, state=some).collect()
    assert len(one) == 1 and one[0].asDict() == full[some].asDict()
    unknown = P.publish_state_stats(spark, sf001, state="No Such State").collect()
    assert len(unknown) == 1
    row = unknown[0].asDict()
    assert row["state_name"] == "No Such State"
    assert all(v == 0 for k, v in row.items() if k != "state_name")


def test_filter_state_is_exact(spark, sf001):
    names = [r["state_name"] for r in P.filter_state(spark, sf001).select("state_name").distinct().collect()]
    s = names[0]
    assert P.filter_state(spark, sf001, s).count() > 0
    assert P.filter_state(spark, sf001, s.lower() + " ").count() == 0
    assert P.filter_state(spark, sf001, "").count() == P.filter_state(spark, sf001).count()


def test_approx_quantiles_within_two_percent(spark, sf001, duck):
    got = {r[0]: r for r in rows_of(P.approx_district_quantiles(spark, sf001), ["district_id", "tests", "n_p10", "n_p50", "n_p90"])}
    exact = duck.sql(
        f"""WITH {S.VALID_TESTS_CTE},
        t AS (SELECT f.district_id, CAST(v.nitrogen_val AS DOUBLE) AS n FROM valid v
              JOIN farms f ON f.farm_id = v.farm_id JOIN districts d ON d.district_id = f.district_id)
        SELECT district_id, count(*), quantile_disc(n, 0.1), quantile_disc(n, 0.5), quantile_disc(n, 0.9)
        FROM t GROUP BY district_id"""
    ).fetchall()
    assert len(exact) == len(got)
    for d, n, q1, q5, q9 in exact:
        g = got[d]
        assert g[1] == n
        for est, ex in zip(g[2:], (q1, q5, q9)):
            assert abs(est - ex) <= 0.02 * abs(ex) + 1e-9, (d, est, ex)


def test_approx_reach_within_two_percent(spark, sf001, duck):
    got = {r[0]: r for r in rows_of(P.approx_reach_counts(spark, sf001), ["state_name", "tests", "farms_reached", "farmers_reached"])}
    exact = duck.sql(
        f"""WITH {S.VALID_TESTS_CTE},
        t AS (SELECT s.name AS state_name, v.farm_id, f.farmer_id FROM valid v
              JOIN farms f ON f.farm_id = v.farm_id JOIN districts d ON d.district_id = f.district_id
              JOIN states s ON s.state_id = d.state_id)
        SELECT state_name, count(*), count(DISTINCT farm_id), count(DISTINCT farmer_id) FROM t GROUP BY ROLLUP(state_name)"""
    ).fetchall()
    assert len(exact) == len(got)
    for s, n, farms, farmers in exact:
        g = got[s]
        assert g[1] == n
        assert abs(g[2] - farms) <= 0.02 * farms
        assert abs(g[3] - farmers) <= 0.02 * farmers


def test_dashboard_report_equals_its_parts(spark, sf001):
    from loamlens.plans import dashboard

    report = dashboard.build_dashboard_report(spark, sf001, year=2024).first()
    km = P.key_metrics(spark, sf001).first()
    assert report["key_metrics"].asDict() == km.asDict()
    states = [r.asDict() for r in report["states"]]
    assert states == [r.asDict() for r in P.state_distribution(spark, sf001).orderBy("position").collect()]
    districts = [r.asDict() for r in report["districts"]]
    assert districts == [r.asDict() for r in P.district_summary(spark, sf001).orderBy("position").collect()]
    trends = [r.asDict() for r in report["trends"]]
    assert trends == [r.asDict() for r in P.monthly_npk_trends(spark, sf001, 2024).orderBy("month").collect()]
    one = dashboard.build_dashboard_report(spark, sf001, year=2024, state=states[0]["state_name"]).first()
    assert {d["state_name"] for d in one["districts"]} == {states[0]["state_name"]}
