"""Physical plans: native expressions, pushed-down filters and the search plan shape."""

from pyspark.sql import functions as F

from khonha.functions.hashing import hash_vector
from khonha.functions.text import clean_text, product_prompt
from khonha.operators.catalog import eligible_products
from khonha.plans.search_report import search_report
from khonha.sources.tables import scan_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_and_encoder_stay_in_the_jvm(spark, sf001):
    cat = scan_table(spark, sf001, "product_catalog")
    df = cat.select(clean_text(product_prompt("product_name_en", "product_name_th",
                                              "product_description_en",
                                              "product_description_th")).alias("t"),
                    hash_vector("product_name_th").alias("v"))
    text = plan(df)
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_sellable_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan(eligible_products(scan_table(spark, sf001, "product_catalog")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = text[text.index("PushedFilters: ["):].split("]")[0]
    for f in ("IsNotNull(product_photo)", "GreaterThan(product_price,0.0)"):
        assert f in pushed


def test_scan_reads_only_needed_columns(spark, sf001):
    df = scan_table(spark, sf001, "search_history").select("search_term").where(
        F.col("search_term").isNotNull())
    assert "ReadSchema: struct<search_term:string>" in plan(df)


def test_keyword_report_searches_the_corpus_in_place(spark, sf001):
    report = search_report(scan_table(spark, sf001, "keyword_lists"),
                           scan_table(spark, sf001, "product_catalog"))
    text = plan(report)
    assert "MapInArrow" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
