import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import (
    SCHEMA,
    generate_edge_case_texts,
    make_documents_df,
    generate_dirty_rows,
)
from wiresift.frames import local_frame


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return generate_edge_case_texts()


@pytest.fixture(scope="session")
def docs(spark: SparkSession, texts: dict) -> DataFrame:
    return make_documents_df(spark, texts)


@pytest.fixture(scope="session")
def irregular_docs(spark: SparkSession) -> DataFrame:
    return local_frame(spark, generate_dirty_rows(), SCHEMA).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return local_frame(spark, [], SCHEMA)
