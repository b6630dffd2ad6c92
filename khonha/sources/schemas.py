"""Declared schemas of the raw inputs.  Scans never infer a schema."""

from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, FloatType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

PRODUCT_CATALOG = StructType([
    StructField("product_id", LongType()),
    StructField("merchant_id", LongType()),
    StructField("product_name_en", StringType()),
    StructField("product_name_th", StringType()),
    StructField("product_description_th", StringType()),
    StructField("product_description_en", StringType()),
    StructField("product_photo", StringType()),
    StructField("product_price", DoubleType()),
    StructField("updated_at", TimestampType()),
])

SEARCH_HISTORY = StructType([
    StructField("search_term", StringType()),
    StructField("menu_id", StringType()),
    StructField("shop_name", StringType()),
    StructField("user_pseudo_id", StringType()),
    StructField("platform", StringType()),
    StructField("event_time", TimestampType()),
    StructField("ingested_at", TimestampType()),
])

KEYWORD_LISTS = StructType([
    StructField("source_no", IntegerType()),
    StructField("row_no", LongType()),
    StructField("keyword", StringType()),
])

QUEUE_MESSAGES = StructType([
    StructField("message_id", StringType()),
    StructField("body", StringType()),
    StructField("sent_at", TimestampType()),
    StructField("receive_count", IntegerType()),
])

EMBEDDING_REQUESTS = StructType([
    StructField("request_id", StringType()),
    StructField("text", StringType()),
    StructField("received_at", TimestampType()),
])

PRODUCT_VECTORS = StructType([
    StructField("product_id", LongType()),
    StructField("lang", StringType()),
    StructField("vector", ArrayType(FloatType())),
    StructField("encoded_at", TimestampType()),
])

# The shape of Spark's binaryFile source, so a folder listing and a stored
# copy of it are read the same way.
BINARY_FILES = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

SCHEMAS = {
    "product_catalog": PRODUCT_CATALOG,
    "search_history": SEARCH_HISTORY,
    "keyword_lists": KEYWORD_LISTS,
    "queue_messages": QUEUE_MESSAGES,
    "embedding_requests": EMBEDDING_REQUESTS,
    "product_vectors": PRODUCT_VECTORS,
    "run_files": BINARY_FILES,
}
