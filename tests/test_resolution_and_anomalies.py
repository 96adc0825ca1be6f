"""Name variants, resolved customers and anomaly scores on rows built here; the
names and values are made up for the tests."""

import math

from pyspark.sql import functions as F

from ordermart.plans import marts, quality, silver
from tests.fixtures import bronze_from_csv

# "Ana Lima" in four spellings: decomposed accent, upper case, padded; plus one other.
VARIANTS = (
    "1,Ana Líma,P,C,1,10.0,R,completed,2026-01-01\n"
    "2,ANA LÍMA,P,C,2,10.0,R,completed,2026-01-02\n"
    "3,  Ana Líma ,P,C,1,10.0,R,completed,2026-01-03\n"
    "4,Ana Líma,P,C,1,10.0,R,completed,2026-02-03\n"
    "5,Bo Ek,P,C,1,5.0,R,completed,2026-02-04\n"
    "6,,P,C,1,7.0,R,completed,2026-02-05\n"
)


def test_name_variants_group_spellings(spark):
    got = quality.customer_name_variants(bronze_from_csv(spark, VARIANTS)).collect()
    assert len(got) == 1
    row = got[0]
    assert row.normal_name == "ana líma" and row.rows == 4 and len(row.spellings) == 4
    assert row.spellings == sorted(row.spellings)


def test_resolved_customers_merge_spellings_and_keep_totals(spark):
    s = silver.stg_sales(bronze_from_csv(spark, VARIANTS))
    got = {r.customer_name: r for r in quality.resolve_customers(s).collect()}
    ana = [r for r in got.values() if r.spellings == 4][0]
    assert ana.total_orders == 4 and ana.total_revenue == 50.0
    assert ana.first_order.isoformat() == "2026-01-01" and ana.most_recent_order.isoformat() == "2026-02-03"
    assert got[None].customer_id is None
    again = {r.customer_id for r in quality.resolve_customers(s.repartition(3)).collect()}
    assert again == {r.customer_id for r in got.values()}


def test_resolution_preserves_totals_on_real_tables(spark, sf001):
    s = silver.stg_sales(spark.read.parquet(f"{sf001}/bronze_orders.parquet"))
    r = quality.resolve_customers(s).agg(F.sum("total_orders"), F.sum("total_revenue")).first()
    c = marts.customer_summary(s).agg(F.sum("total_orders"), F.sum("total_revenue")).first()
    assert r[0] == c[0] and math.isclose(r[1], c[1], rel_tol=1e-12)


def test_anomaly_scores_flag_planted_rows_only(spark):
    normal = "".join(
        f"{i},C{i % 7},Widget,Tools,{1 + i % 3},{100.0 + (i % 5)},R,completed,2026-03-{1 + i % 27:02d} 10:00:00\n"
        for i in range(200)
    )
    planted = (
        "900,Cx,Widget,Tools,2,9999.0,R,completed,2026-03-05 10:00:00\n"
        "901,Cx,Widget,Tools,500,101.0,R,completed,2026-03-05 10:00:00\n"
        "902,Cx,Widget,Tools,2,101.0,R,completed,2019-01-01 10:00:00\n"
        "903,Cx,Widget,Tools,2,101.0,R,cancelled_invalid,2026-02-30 10:00:00\n"
    )
    scored = quality.order_anomaly_scores(bronze_from_csv(spark, normal + planted))
    flagged = sorted(r.order_id for r in scored.where("flagged").collect())
    assert flagged == [900, 901, 902, 903]
    assert scored.count() == 204


def test_daily_volume_anomalies_flag_a_spike_day(spark):
    import datetime as dt

    from ordermart.plans import analytics

    rows, oid = [], 0
    start = dt.date(2026, 1, 1)
    for day in range(40):
        n = 40 if day == 35 else 10 + day % 3
        for _ in range(n):
            rows.append(f"{oid},C{oid % 9},P,C,1,10.0,R,completed,{(start + dt.timedelta(days=day)).isoformat()} 09:00:00\n")
            oid += 1
    s = silver.stg_sales(bronze_from_csv(spark, "".join(rows)))
    got = {r.order_date: r for r in analytics.daily_volume_anomalies(s).collect()}
    assert [d for d, r in got.items() if r.flagged] == [start + dt.timedelta(days=35)]
    assert got[start].history_days == 0 and not got[start].flagged
