import pytest

from pyspark.sql.types import LongType, StringType, StructField, StructType


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from texts, or (doc_id, text) pairs."""
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType())])
    return lambda texts: spark.createDataFrame([t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)], schema).repartition(3)
