"""CSV and JSON round trips, insert-if-absent appends and the warehouse load."""

import os
import tempfile


from reviewlens.operators.warehouse import bank_rating_report, bank_sentiment_report, new_banks
from reviewlens.plans.warehouse_load import load_warehouse
from reviewlens.session import load
from reviewlens.sources.csv import read_reviews_csv, read_trimmed_csv, write_csv
from reviewlens.sources.landing import collect_app_info
from reviewlens.sources.reports import read_json_report, write_json_report
from reviewlens.sources.warehouse import append_new


def test_csv_round_trip_keeps_text_and_nulls(spark):
    folder = os.path.join(tempfile.mkdtemp(), "out")
    rows = [(1, "a", 'He said "hi", then\nleft\t ', 4.0), (2, "", None, None), (3, None, "N/A", 0.0), (4, "b", "  spaced  ", 5.0)]
    df = spark.createDataFrame(rows, "seq bigint, review_id string, review_text string, rating double")
    write_csv(df.limit(1), folder)
    write_csv(df.repartition(2), folder)
    schema = df.schema
    back = {r["seq"]: tuple(r) for r in read_reviews_csv(spark, folder, schema, null_tokens=()).collect()}
    assert back == {r[0]: r for r in rows}
    tokens = {r["seq"]: tuple(r) for r in read_reviews_csv(spark, folder, schema).collect()}
    assert tokens[2][1] is None and tokens[3][2] is None


def test_trimmed_csv_drops_bom_and_spaces(spark):
    folder = os.path.join(tempfile.mkdtemp(), "apps")
    lines = spark.createDataFrame([(0, "\ufeffBANK_CODE,BANK_NAME,APP_ID"), (1, '"B1"," Bank One \t","app.one"')], "k int, value string")
    lines.coalesce(1).sortWithinPartitions("k").select("value").write.text(folder)
    out = read_trimmed_csv(spark, folder, ["bank_code", "bank_name"])
    assert out.columns == ["bank_code", "bank_name", "app_id"]
    assert [tuple(r) for r in out.collect()] == [("B1", "Bank One", "app.one")]


def test_json_report_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(), "report")
    schema = "bank_name string, by_rating array<struct<rating:double,total:bigint>>"
    df = spark.createDataFrame([("Bänk", [(1.0, 2), (5.0, 1)]), ("Empty", [])], schema)
    write_json_report(df, folder)
    back = sorted(tuple(r) for r in read_json_report(spark, folder, df.schema).collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_append_is_insert_if_absent(spark):
    folder = os.path.join(tempfile.mkdtemp(), "t")
    base = spark.createDataFrame([("a", 1), ("b", 2)], "review_id string, v int")
    base.write.parquet(folder)
    batch = spark.createDataFrame([("b", 9), ("c", 3)], "review_id string, v int")
    append_new(batch, folder, "review_id")
    append_new(batch, folder, "review_id")
    assert sorted(tuple(r) for r in spark.read.parquet(folder).collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_warehouse_load_twice_adds_nothing(spark, sf01):
    root = tempfile.mkdtemp(prefix="wh-")
    load(spark, sf01, "stored_banks").write.parquet(f"{root}/banks")
    load(spark, sf01, "stored_reviews").write.parquet(f"{root}/reviews")
    args = (load(spark, sf01, "raw_reviews"), load(spark, sf01, "polarity_words"), load(spark, sf01, "bank_apps"), load(spark, sf01, "app_listings"), root, "2024-02-01")
    first = load_warehouse(spark, *args).count()
    assert first > 0
    assert load_warehouse(spark, *args).count() == 0
    reviews = spark.read.parquet(f"{root}/reviews")
    assert reviews.count() == reviews.select("review_id").distinct().count()
    banks = spark.read.parquet(f"{root}/banks")
    assert banks.count() == banks.select("bank_name").distinct().count()
    again = new_banks(collect_app_info(load(spark, sf01, "app_listings"), load(spark, sf01, "bank_apps")), banks)
    assert again.count() == 0


def test_bank_reports_keep_banks_without_reviews(spark):
    banks = spark.createDataFrame([(1, "A", "a"), (2, "B", "b")], "bank_id bigint, bank_name string, app_name string")
    reviews = spark.createDataFrame([("r1", 1, 4.0, "positive"), ("r2", 1, 5.0, "positive"), ("r3", 1, None, None)], "review_id string, bank_id bigint, rating double, sentiment_label string")
    rating = [tuple(r) for r in bank_rating_report(banks, reviews).collect()]
    assert rating[0][:4] == (2, "B", "b", 0) and rating[0][4] is None
    assert float(rating[1][4]) == 4.5 and rating[1][3] == 3
    sent = [tuple(r) for r in bank_sentiment_report(banks, reviews).collect()]
    assert sent == [("A", "positive", 2), ("A", None, 1), ("B", None, 1)]


def test_a_row_without_key_is_appended_once(spark, tmp_path):
    folder = str(tmp_path / "reviews")
    spark.createDataFrame([("a", 1)], "review_id string, rating int").write.parquet(folder)
    batch = spark.createDataFrame([("a", 2), (None, 3), ("b", 4)], "review_id string, rating int")
    assert {tuple(r) for r in append_new(batch, folder, "review_id").collect()} == {(None, 3), ("b", 4)}
    assert append_new(batch, folder, "review_id").isEmpty()
