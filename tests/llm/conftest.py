import pytest
from pyspark.sql import types as T

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (id, text) pairs, in the columns of the documents table."""
    return lambda rows: spark.createDataFrame([(i, t, "en", "made-up", len(t) if t is not None else None) for i, t in rows], DOCUMENT)


@pytest.fixture(scope="session")
def empty_documents(spark):
    return spark.createDataFrame([], T._parse_datatype_string(DOCUMENT))
