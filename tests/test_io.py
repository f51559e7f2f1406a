"""CSV scans, lineage, manifests and catalog sinks (text values made up for the tests)."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from kpiforge.sources import catalog
from kpiforge.sources import manifest as manifest_module
from kpiforge.sources.csv import read_raw_csv, write_csv
from kpiforge.sources.lineage import stamp_lineage
from kpiforge.sources.manifest import MissingFilesError, load_manifest

# Made-up review texts with line breaks, quotes, padding, accents and emoji.
TEXTS = [
    ("r1", "line one\nline two", "  padded  "),
    ("r2", "windows\r\nbreak", 'she said "great"'),
    ("r3", "", None),
    ("r4", None, "ótimo 😀, obrigado"),
    ("r5", "ends with return\r", "\ttab"),
]


@pytest.fixture
def ns(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    catalog.ensure_namespace(spark, name, scratch)
    return name


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame(TEXTS, "review_id string, message string, title string")
    write_csv(df.repartition(3), scratch)
    back = read_raw_csv(spark, scratch)
    assert back.columns == ["review_id", "message", "title"]
    assert dict(back.dtypes) == {"review_id": "string", "message": "string", "title": "string"}
    want = {r[0]: (r[1] or None, r[2] or None) for r in TEXTS}
    got = {r["review_id"]: (r["message"], r["title"]) for r in back.collect()}
    assert got == want


def test_lineage_names_each_file(spark, scratch):
    df = spark.createDataFrame([(str(i),) for i in range(20)], "v string")
    write_csv(df.repartition(4), scratch)
    at = dt.datetime(2024, 1, 2, 3, 4, 5)
    out = stamp_lineage(read_raw_csv(spark, scratch), at)
    rows = out.collect()
    assert len(rows) == 20 and {r["_ingested_at"] for r in rows} == {at}
    files = {r["_source_file"] for r in rows}
    assert len(files) == 4 and all("/" not in f and f.endswith(".csv") for f in files)


def test_manifest_names_every_missing_file_and_loads_nothing(spark, scratch, ns):
    write_csv(spark.createDataFrame([("1",)], "a string"), f"{scratch}/present.csv")
    manifest = {"present.csv": catalog.qualified(ns, "p"), "gone.csv": catalog.qualified(ns, "g"),
                "also_gone.csv": catalog.qualified(ns, "h")}
    with pytest.raises(MissingFilesError) as err:
        load_manifest(spark, scratch, manifest)
    assert err.value.missing == ["also_gone.csv", "gone.csv"]
    assert not spark.catalog.tableExists(f"{ns}.p")


def test_manifest_loads_all(spark, scratch, ns):
    write_csv(spark.createDataFrame([("1", "x"), ("2", "y")], "a string, b string"), f"{scratch}/one.csv")
    write_csv(spark.createDataFrame([("3",)], "c string"), f"{scratch}/two.csv")
    out = load_manifest(spark, scratch, {"one.csv": catalog.qualified(ns, "one"), "two.csv": catalog.qualified(ns, "two")})
    assert {r["file_name"]: r["rows"] for r in out.collect()} == {"one.csv": 2, "two.csv": 1}
    assert spark.table(f"{ns}.one").columns == ["a", "b", "_ingested_at", "_source_file"]


def test_failed_manifest_load_changes_no_table(spark, scratch, ns, monkeypatch):
    one, two = catalog.qualified(ns, "one"), catalog.qualified(ns, "two")
    write_csv(spark.createDataFrame([("new",)], "a string"), f"{scratch}/one.csv")
    write_csv(spark.createDataFrame([("new",)], "a string"), f"{scratch}/two.csv")
    manifest = {"one.csv": one, "two.csv": two}
    for name in (one, two):
        catalog.overwrite_table(spark.createDataFrame([("old",)], "a string"), name)

    def shown():
        return [[r["a"] for r in spark.table(name).collect()] for name in (one, two)]

    write = manifest_module.overwrite_table

    def failing(df, name):
        if "two" in name:
            raise OSError("disk full")
        return write(df, name)

    monkeypatch.setattr(manifest_module, "overwrite_table", failing)
    with pytest.raises(OSError):
        load_manifest(spark, scratch, manifest)
    assert shown() == [["old"], ["old"]]
    monkeypatch.undo()
    for _ in range(2):
        load_manifest(spark, scratch, manifest)
        assert shown() == [["new"], ["new"]]


def test_names_switch_together_or_not_at_all(spark, ns):
    names = {n: catalog.qualified(ns, n) for n in ("plain", "view", "fresh", "last", "v1", "v2")}
    for name, value in (("plain", 1), ("v1", 1), ("v2", 2)):
        catalog.overwrite_table(spark.createDataFrame([(value,)], "v int"), names[name])
    catalog.show_together(spark, {names["view"]: names["v1"]})
    with pytest.raises(Exception):
        catalog.show_together(spark, {names["plain"]: names["v2"], names["view"]: names["v2"], names["fresh"]: names["v2"], names["last"]: "absent"})
    assert [spark.table(names[n]).first()["v"] for n in ("plain", "view")] == [1, 1]
    assert not spark.catalog.tableExists(names["fresh"])


def test_overwrite_replaces_rows_and_schema(spark, ns):
    name = catalog.qualified(ns, "t")
    catalog.overwrite_table(spark.range(5).withColumn("old", F.lit(1)), name)
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    assert catalog.overwrite_table(df, name) == 1
    catalog.overwrite_table(df, name)
    assert spark.table(name).columns == ["k", "v"] and spark.table(name).count() == 1


def test_append_keeps_earlier_rows(spark, ns):
    name = catalog.qualified(ns, "h")
    catalog.append_table(spark.createDataFrame([(1,)], "v int"), name)
    catalog.append_table(spark.createDataFrame([(2,)], "v int"), name)
    assert sorted(r["v"] for r in spark.table(name).collect()) == [1, 2]


def test_comments_survive_quotes_and_backslashes(spark, ns):
    name = catalog.qualified(ns, "c")
    catalog.overwrite_table(spark.createDataFrame([(1, 2)], "a int, b int"), name)
    text = "It's a \"quoted\" path C:\\data\\x"
    catalog.apply_comments(spark, {name: text}, {name: {"b": "col's \\ text"}})
    got = {(r["table_name"], r["column_name"]): r["comment"] for r in catalog.read_comments(spark, {"c": name}).collect()}
    assert got == {("c", ""): text, ("c", "b"): "col's \\ text"}


def test_insert_new_keys_is_idempotent(spark, ns):
    name = catalog.qualified(ns, "r")
    catalog.overwrite_table(spark.createDataFrame([("BRL", 1, 4.0)], "currency string, d int, v double"), name)
    source = spark.createDataFrame([("BRL", 1, 9.0), ("BRL", 2, 5.0), ("BRL", 2, 4.5), ("USD", 1, 1.0)],
                                   "currency string, d int, v double")
    assert catalog.insert_new_keys(spark, name, source, ["currency", "d"], ["v"]) == 2
    assert catalog.insert_new_keys(spark, name, source, ["currency", "d"], ["v"]) == 0
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [("BRL", 1, 4.0), ("BRL", 2, 4.5), ("USD", 1, 1.0)]


def test_tables_stored_by_a_column_join_without_a_shuffle(spark, ns):
    names = [catalog.qualified(ns, n) for n in ("by_order", "lines_by_order")]
    for name in names:
        assert catalog.overwrite_table(spark.range(50).withColumn("order_id", F.col("id").cast("string")), name, "order_id") == 50
    first, second = (spark.table(n) for n in names)
    joined = first.join(second.hint("merge"), "order_id")
    assert joined.count() == 50
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_compressed_csv_reads_alike(spark, scratch):
    rows = [("1", ' a "quoted"\r\nnote '), ("2", None)]
    write_csv(spark.createDataFrame(rows, "a string, b string"), scratch, compression="gzip")
    assert sorted(map(tuple, read_raw_csv(spark, scratch).collect())) == rows
