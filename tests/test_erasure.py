"""Erasing a customer, on records made up for the tests."""

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import erasure, history
from tests.test_snapshots import HEADER, LANDING

REST = "pen,x,2,2.5,N,completed,2026-01-02"
LINES = {
    f"1,Ann Café,{REST}": f"1,erased,{REST}",
    f'2,"  ANN CAFÉ, the ""first"" ",{REST}': f"2,erased,{REST}",
    "3,Bob,pen,x,1,1,N,pending,2026-01-02": None,
    "4,ann café": "4,erased",
    "Ann Café": None,
    "": None,
    f'"5",Joann café,{REST},,"a\nb"': f'"5",erased,{REST},,"a\nb"',
    f"6,,{REST}": None,
    f'7,"Ann\nCafé",{REST}': None,
}


def test_only_the_name_is_replaced_and_no_version_keeps_it(spark, scratch):
    rows = [(f"{day}.csv", "p", k, text) for day in (1, 2) for k, text in enumerate(["id,ann café", *LINES])]
    records = spark.createDataFrame(rows, LANDING)
    root, database = f"{scratch}/erased-history", "erasure_test"
    history.update_history(spark, records, root)
    for _ in range(2):
        erasure.publish_tables(spark, {"kept_names": spark.createDataFrame([(1, "Ann Café"), (2, None)], "id long, customer_name string")}, database)

    found = erasure.erase_customer(spark, records, [" ann CAFÉ"], database)
    wanted = {(s, p, k): (LINES.get(text) or text, bool(LINES.get(text))) for s, p, k, text in rows}
    assert {(r.snapshot, r.part_file, r.record_no): (r.text, r.erased) for r in found.collect()} == wanted
    left = found.select(F.get(F.split("text", ","), F.lit(1)).alias("customer")).where("record_no > 0")
    assert erasure.spellings_of(left, ["Ann Café", "erase"]).isEmpty()

    assert {r.customer_name for r in spark.table(f"{database}.stg_sales").collect()} == {"erased", None, "Bob", "Ann\nCafé"}
    for table in spark.catalog.listTables(database):
        text = "".join(map(str, spark.table(f"{database}.{table.name}").drop("text").collect())).lower()
        assert "ann caf" not in text, table.name
    assert {(r.id, r.customer_name) for r in spark.table(f"{database}.kept_names").collect()} == {(1, "erased"), (2, None)}

    again = erasure.snapshots_with_erasures(found)
    assert sorted(again) == ["1.csv", "2.csv"]
    history.update_history(spark, found, root, again)
    names = [r.customer_name for r in history.read_history(spark, root, "customer_summary").collect()]
    assert names.count("erased") == 2 and "Ann Café" not in names


def test_blank_names_are_refused(spark):
    with pytest.raises(ValueError):
        erasure.spellings_of(spark.createDataFrame([("a",)], "customer string"), [" "])


def test_header_is_kept(spark, sf0001):
    found = jobs.erase_customer(spark, sf0001, database="erasure_job").toPandas()
    before = spark.read.parquet(f"{sf0001}/landing_records.parquet").toPandas()
    both = before.merge(found, on=["snapshot", "part_file", "record_no"])
    assert len(both) == len(before) == len(found) and both["erased"].any()
    assert (both["text_x"] == both["text_y"])[~both["erased"]].all()
    assert not found["text"].str.contains("marvessa trading group", case=False).any()
    assert (found.query("record_no == 0")["text"].str.lower() == HEADER).any()
