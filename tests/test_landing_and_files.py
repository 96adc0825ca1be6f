"""Record parsing, snapshot choice, bronze loads, CSV round trips and the JDBC copy."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators.publish import Release
from ordermart.plans import backfill, refresh
from ordermart.sources import csv_snapshot, landing
from tests.fixtures import BRONZE_SCHEMA

# Records of a made-up snapshot: quoting, wrong widths, blanks and untypable numbers.
RECORDS = [
    "the,header,is,ignored",
    '1,"Doe, A",P,C,1,1.0,R,completed,2026-01-01',
    '2,"say ""hi""",P,C,1,1.0,R,completed,2026-01-01',
    '3,"two\nlines",P,C,1,1.0,R,completed,2026-01-01',
    '4,"",P,C,,,R,completed,2026-01-01',
    "5, ,NULL,C,1,1.0,R,completed,2026-01-01",
    "",
    "6,short,P,C,1,1.0,R,completed",
    "7,long,P,C,1,1.0,R,completed,2026-01-01,extra",
    "8,trailing,P,C,1,1.0,R,completed,2026-01-01,",
    " 9 ,spaces,P,C, 3 , 2.5 ,R,completed,2026-01-01",
]


def _landing(spark, snapshots: dict[str, list[str]]):
    rows = [
        (snap, "part-00000.csv", i, text)
        for snap, records in snapshots.items()
        for i, text in enumerate(records)
    ]
    return spark.createDataFrame(rows, "snapshot string, part_file string, record_no long, text string")


def test_records_split_like_a_csv_reader(spark):
    lr = _landing(spark, {"orders_raw_2026-01-01.csv": RECORDS})
    got = {r.record_no: r for r in landing.snapshot_records(lr).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 10]
    assert got[1].f2 == "Doe, A" and got[2].f2 == 'say "hi"' and got[3].f2 == "two\nlines"
    assert got[4].f2 is None and got[4].f5 is None and got[4].f6 is None
    assert got[5].f2 == " " and got[5].f3 == "NULL"
    skipped = {r.record_no: r.field_count for r in landing.skipped_records(lr).collect()}
    assert skipped == {6: 0, 7: 8, 8: 10, 9: 10}


def test_load_types_numbers_and_allows_spaces(spark):
    lr = _landing(spark, {"orders_raw_2026-01-01.csv": RECORDS})
    rows = {r.order_id: r for r in landing.load_snapshot(lr).collect()}
    assert rows[9].quantity == 3 and rows[9].unit_price == 2.5
    assert rows[4].quantity is None and rows[4].unit_price is None


@pytest.mark.parametrize("bad", ["abc", "5.0", "2147483648", "n/a"])
def test_untypable_number_fails_the_load(spark, bad):
    lr = _landing(spark, {"orders_raw_2026-01-01.csv": ["h", f"1,A,P,C,{bad},1.0,R,completed,2026-01-01"]})
    with pytest.raises(Exception, match="invalid integer"):
        landing.load_snapshot(lr).collect()
    found = landing.untypable_values(lr).collect()
    assert [(r.column_name, r.value) for r in found] == [("quantity", bad)]


def test_greatest_name_wins_and_case_matters(spark):
    lr = _landing(
        spark,
        {
            "archive_2026-04-02.csv": ["H", "1,A,P,C,1,1.0,R,completed,2026-01-01"],
            "orders_raw_2026-03-30.csv": ["h", "1,A,P,C,1,1.0,R,completed,2026-01-01"],
            "orders_raw_2026-03-31.csv": ["h"],
        },
    )
    row = landing.latest_snapshot(lr).collect()
    assert [tuple(r) for r in row] == [("orders_raw_2026-03-31.csv", 1, 0)]
    assert landing.load_snapshot(lr).count() == 0
    inv = {r.snapshot: r for r in landing.snapshot_inventory(lr).collect()}
    assert inv["orders_raw_2026-03-31.csv"].is_newest and not inv["archive_2026-04-02.csv"].is_newest


def test_no_snapshot_raises(spark):
    lr = spark.createDataFrame([], "snapshot string, part_file string, record_no long, text string")
    with pytest.raises(FileNotFoundError):
        landing.latest_snapshot(lr)


def test_export_round_trip_keeps_every_row(spark, sf0001):
    bronze = spark.read.parquet(f"{sf0001}/bronze_orders.parquet")
    back = jobs.export_snapshot_csv(spark, sf0001, landing_dir=tempfile.mkdtemp(dir="/tmp"))
    cols = bronze.columns
    norm = [F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in bronze.dtypes]
    assert back.exceptAll(bronze.select(*norm)).count() == 0
    assert bronze.select(*norm).exceptAll(back.select(*cols)).count() == 0


def test_export_keeps_spaces_quotes_and_line_breaks(spark):
    rows = [(1, "  padded  ", 'say "hi"', "a,b", 1, 1.5, "two\nlines", "completed", "2026-01-01"),
            (None, None, "", "x", None, None, "R", "pending", None)]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    out = tempfile.mkdtemp(dir="/tmp")
    path = csv_snapshot.write_snapshot(df, out, dt.date(2026, 1, 2))
    assert path.endswith("orders_raw_2026-01-02.csv")
    back = sorted(map(tuple, csv_snapshot.read_snapshot(spark, path, "bigint").collect()), key=str)
    want = sorted([rows[0], (None, None, None, "x", None, None, "R", "pending", None)], key=str)
    assert back == want
    csv_snapshot.write_snapshot(df.limit(1), out, dt.date(2026, 1, 2))
    assert csv_snapshot.read_snapshot(spark, path).count() == 1


def test_snapshot_part_files_are_bounded(spark):
    rows = [(k, "Ann", "Lamp", "Home", 1, 1.5, "two\nlines", "completed", None) for k in range(10)]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(1)
    path = csv_snapshot.write_snapshot(df, tempfile.mkdtemp(dir="/tmp"), dt.date(2026, 1, 2), part_records=4)
    back = csv_snapshot.read_snapshot(spark, path, "bigint").withColumn("part", F.input_file_name()).collect()
    assert sorted(tuple(row)[:-1] for row in back) == rows
    assert sorted(Counter(row.part for row in back).values()) == [2, 4, 4]


def test_generated_snapshot_part_files_are_bounded(spark, sf0001):
    n = csv_snapshot.PART_RECORDS * (spark.sparkContext.defaultParallelism + 1)
    back = jobs.write_test_snapshot(spark, sf0001, landing_dir=tempfile.mkdtemp(dir="/tmp"), n=n)
    sizes = [row["count"] for row in back.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == n + 3
    assert max(sizes) <= csv_snapshot.PART_RECORDS


def test_database_roundtrip_keeps_multiset(spark, sf0001):
    bronze = spark.read.parquet(f"{sf0001}/bronze_orders.parquet")
    back = jobs.database_roundtrip(spark, sf0001, url="jdbc:derby:memory:tests_rt;create=true")
    assert back.rdd.getNumPartitions() > 1
    assert back.exceptAll(bronze).count() == 0 and bronze.exceptAll(back).count() == 0
    again = jobs.database_roundtrip(spark, sf0001, url="jdbc:derby:memory:tests_rt;create=true")
    assert again.count() == bronze.count()


def test_failed_refresh_keeps_previous_tables(spark):
    db = "refresh_test_db"
    good = _landing(spark, {"orders_raw_2026-01-01.csv": ["h", "1,A,P,C,2,10.0,R,completed,2026-01-01"]})
    report = refresh.daily_refresh(spark, good, db)
    assert report.count() == 12
    before = spark.table(f"{db}.revenue_by_region").collect()
    bad = _landing(spark, {"orders_raw_2026-01-02.csv": ["h", "1,A,P,C,abc,10.0,R,completed,2026-01-02"]})
    with pytest.raises(Exception):
        refresh.daily_refresh(spark, bad, db)
    assert spark.table(f"{db}.revenue_by_region").collect() == before
    assert spark.table(f"{db}.bronze_orders").count() == 1


def test_release_aborts_without_publishing(spark):
    db = "release_test_db"
    with Release(spark, db) as r:
        r.stage("t", spark.range(3))
    with pytest.raises(RuntimeError):
        with Release(spark, db) as r:
            r.stage("t", spark.range(5))
            raise RuntimeError("build failed")
    assert spark.table(f"{db}.t").count() == 3


def test_failing_checks_can_raise_after_writing_the_report(spark, sf0001):
    from ordermart.operators.checks import ChecksFailed

    with pytest.raises(ChecksFailed):
        jobs.check_suite(spark, sf0001, database="raise_test_db", on_failure="raise")
    assert spark.table("raise_test_db.check_report").count() == 12


def test_backfill_rejects_whole_snapshots_and_restarts(spark):
    lr = _landing(
        spark,
        {
            "orders_raw_2026-01-01.csv": ["h", "1,A,P,C,1,1.0,R,completed,2026-01-01", "2,B,P,C,x,1.0,R,completed,2026-01-01"],
            "orders_raw_2026-01-02.csv": ["h", "1,A,P,C,1,1.0,R,completed,2026-01-02", "1,A,P,C,1,1.0,R,completed,2026-01-02"],
            "orders_raw_2026-01-03.csv": ["h"],
        },
    )
    root = tempfile.mkdtemp(dir="/tmp")
    h, rej = f"{root}/history", f"{root}/rejected"
    first = sorted(map(tuple, backfill.backfill(spark, lr, h, rej).collect()))
    assert [r[0] for r in first] == ["orders_raw_2026-01-02.csv"] * 2
    assert [r.snapshot for r in backfill.rejected_snapshots(spark, rej).collect()] == ["orders_raw_2026-01-01.csv"]
    assert sorted(map(tuple, backfill.backfill(spark, lr, h, rej).collect())) == first


def test_folder_refresh_takes_the_greatest_name(spark, sf001):
    import os

    landing_dir = tempfile.mkdtemp(dir="/tmp")
    cat = spark.read.parquet(f"{sf001}/product_catalogue.parquet")
    from ordermart.plans import synthetic

    new = synthetic.synthetic_orders(spark, cat, 500, seed=1)
    old = synthetic.synthetic_orders(spark, cat, 200, seed=2)
    csv_snapshot.write_snapshot(new, landing_dir, dt.date(2026, 3, 31))
    csv_snapshot.write_snapshot(old, landing_dir, dt.date(2026, 3, 30), prefix="archive_")
    # A later date under a name that sorts first: the name decides, not the date.
    assert csv_snapshot.newest_snapshot_path(spark, landing_dir).endswith("orders_raw_2026-03-31.csv")
    report = jobs.refresh_landing_folder(spark, landing_dir, database="folder_db")
    assert report.count() == 12
    assert spark.table("folder_db.bronze_orders").count() == 503
    with open(os.path.join(landing_dir, "zzz_empty.csv"), "w"):
        pass
    with pytest.raises(FileNotFoundError):
        csv_snapshot.newest_snapshot_path(spark, landing_dir)
    with pytest.raises(FileNotFoundError):
        csv_snapshot.newest_snapshot_path(spark, tempfile.mkdtemp(dir="/tmp"))


def test_header_only_newest_snapshot_gives_empty_tables_and_passing_checks(spark):
    db = "header_only_db"
    lr = _landing(spark, {"orders_raw_2026-01-01.csv": ["h", "1,A,P,C,1,1.0,R,completed,2026-01-01"],
                          "orders_raw_2026-01-02.csv": ["order_id,customer_name"]})
    report = refresh.daily_refresh(spark, lr, db).collect()
    assert len(report) == 12 and all(r.passed for r in report)
    assert spark.table(f"{db}.bronze_orders").count() == 0
    assert spark.table(f"{db}.revenue_by_region").count() == 0


def test_backfill_lists_loaded_snapshots_from_folders(spark):
    name = "orders_raw_2026-01-01 (copy=1).csv"
    lr = _landing(spark, {name: ["h", "1,A,P,C,1,1.0,R,completed,2026-01-01"]})
    root = tempfile.mkdtemp(dir="/tmp")
    backfill.backfill(spark, lr, f"{root}/h", f"{root}/r")
    assert backfill.loaded_snapshots(spark, f"{root}/h") == [name]
    assert backfill.backfill(spark, lr, f"{root}/h", f"{root}/r").count() == 1


def test_published_bronze_carries_column_comments(spark):
    db = "comments_db"
    lr = _landing(spark, {"orders_raw_2026-01-01.csv": ["h", "1,A,P,C,1,1.0,R,completed,2026-01-01"]})
    refresh.daily_refresh(spark, lr, db)
    slot = [t.name for t in spark.catalog.listTables(db) if t.name.startswith("bronze_orders__")][0]
    described = {c.name: c.description for c in spark.catalog.listColumns(f"{db}.{slot}")}
    assert all(described[c] for c in ("order_id", "quantity", "unit_price", "status"))


def test_rerun_gives_the_same_tables_and_report(spark, sf0001):
    db = "rerun_db"
    lr = spark.read.parquet(f"{sf0001}/landing_records.parquet")
    first = sorted(map(tuple, refresh.daily_refresh(spark, lr, db).collect()))
    tables = {n: spark.table(f"{db}.{n}").collect() for n in ("bronze_orders", "stg_sales", "revenue_by_region")}
    second = sorted(map(tuple, refresh.daily_refresh(spark, lr, db).collect()))
    assert first == second
    for n, rows in tables.items():
        assert sorted(map(tuple, spark.table(f"{db}.{n}").collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_command_line_exit_codes(spark, sf0001):
    from ordermart.__main__ import main

    code = main(["refresh", "--data", sf0001, "--database", "cli_db"])
    report = spark.table("cli_db.check_report").collect()
    assert len(report) == 12
    assert code == (0 if all(r.passed for r in report) else 1)
    assert main(["publish", "--data", sf0001, "--database", "cli_db"]) == 0
    assert main(["refresh-folder", "--landing", tempfile.mkdtemp(dir="/tmp"), "--database", "cli_db"]) == 2


def test_every_refresh_is_recorded_also_one_that_fails(spark):
    from ordermart.plans import refresh

    # Made-up records: the first snapshot can be loaded, the second holds a bad price.
    good = "1,Ann,Lamp,Home,1,5.0,Hills,completed,2026-01-01"
    rows = [
        ("a_1.csv", "part-0", 0, "header"),
        ("a_1.csv", "part-0", 1, good),
        ("a_2.csv", "part-0", 0, "header"),
        ("a_2.csv", "part-0", 1, good.replace("5.0", "cheap")),
    ]
    records = spark.createDataFrame(rows, "snapshot string, part_file string, record_no long, text string")
    database = "recorded_runs"
    assert refresh.run_history(spark, database).count() == 0
    refresh.daily_refresh(spark, records.where("snapshot = 'a_1.csv'"), database)
    with pytest.raises(Exception, match="cheap"):
        refresh.daily_refresh(spark, records, database)
    runs = refresh.run_history(spark, database).orderBy("started_at").collect()
    assert [(r.snapshot, r.status, r.failed_checks) for r in runs] == [("a_1.csv", "succeeded", []), ("a_2.csv", "failed", [])]
    assert runs[0].error is None and "cheap" in runs[1].error
    assert spark.table(f"{database}.bronze_orders").count() == 1


def test_a_record_without_an_order_id_is_loaded(spark):
    text = ",Ann,Lamp,Home,1,5.0,Hills,completed,2026-01-01"
    records = spark.createDataFrame([("a.csv", "part-0", 1, text)], "snapshot string, part_file string, record_no long, text string")
    row = landing.load_snapshot(records).first()
    assert (row.order_id, row.customer_name, row.unit_price) == (None, "Ann", 5.0)


def test_exported_ids_may_need_64_bits(spark):
    fields = spark.createDataFrame([("3000000000", *"abc", "1", "2.5", *"def")], [f"f{k}" for k in range(1, 10)])
    assert landing.type_fields(fields, order_id_type="bigint").first().order_id == 3_000_000_000
    with pytest.raises(Exception, match="3000000000"):
        landing.type_fields(fields).collect()


def test_forecast_needs_two_complete_months(spark):
    import datetime as dt

    from ordermart.plans import analytics

    trends = spark.createDataFrame([(dt.date(2026, 1, 1), 5.0)], "month date, total_revenue double")
    with pytest.raises(Exception, match="two complete months"):
        analytics.monthly_revenue_forecast(trends).collect()
