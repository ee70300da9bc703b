"""Queries and the pipeline run over the small and the odd tables, where rows
repeat and values are missing."""

import pytest
from starmart.llm import queries
from tests.helpers import data_dir

ONE_ROW_EACH = ["exact_copies", "near_copies", "encoded_documents", "personal_data_spans", "quality_of_documents",
                "licensed_documents"]


def test_other_tables(spark):
    folder = data_dir("odd")
    assert queries.judged_pages(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert queries.similar_vectors(spark, folder).count() > 0
    assert queries.token_counts(spark, folder).count() > 1000
