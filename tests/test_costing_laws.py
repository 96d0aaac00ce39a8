"""Laws of the cost conversion operators."""

from stockwise import config
from stockwise.operators import costing
from stockwise.sources.tables import Tables


def test_upsert_is_idempotent(spark, sf_small):
    t = Tables(spark, sf_small)
    incoming = costing.import_process_costs(t.feed_lines, t.orgs, t.org_items, t.org_periods,
                                            config.DEFAULT_AS_OF)["components"]
    current = costing.current_components(t.item_costs)
    once = costing.upsert_cost_components(current, incoming)
    twice = costing.upsert_cost_components(once.drop("action"), incoming)
    cols = ["item_id", "org_id", "period_id", "cost_class", "cost_level", "cost"]
    assert sorted(once.select(*cols).collect()) == sorted(twice.select(*cols).collect())


def test_summary_counts_add_up(spark, sf_small):
    t = Tables(spark, sf_small)
    for r in costing.conversion_summary(t.feed_lines, t.orgs, t.org_items).collect():
        assert r.valid + r.errors == r.total and r.unprocessed <= r.valid


def test_numbering_matches_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    rows = [("a", n) for n in range(1, 2500, 3)] + [("b", n) for n in (5, 70000, 3)]
    df = spark.createDataFrame(rows, "file_name string, line_no int")
    got = costing.number_within(df, "file_name", "line_no", bucket_size=100).collect()
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))).collect()
    assert sorted(got) == sorted(want)
