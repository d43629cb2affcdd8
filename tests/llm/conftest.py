"""Shared fixtures for the corpus operator tests."""

import os

import pytest

from tests.llm.corpus import make_documents_df


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions without coalescing to keep tests distributed but fast."""
    previous_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", previous_partitions)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
