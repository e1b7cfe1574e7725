from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import samples


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return samples.build_edge_case_rows()


@pytest.fixture(scope="session")
def corpus_dir(
    spark: SparkSession, rows: list[tuple], tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Input directory with the edge-case rows, plus extra columns whose names conflict with the operators' own."""
    input_dir = tmp_path_factory.mktemp("corpus")
    samples.add_conflicting_columns(
        samples.create_documents_df(spark, rows)
    ).write.parquet(f"{input_dir}/documents.parquet")
    return str(input_dir)


@pytest.fixture(scope="session")
def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that even small inputs span multiple shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
