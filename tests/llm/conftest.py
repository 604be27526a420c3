"""Shared helpers of the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Make a table of documents from ``(doc_id, text)``."""
    return lambda rows: spark.createDataFrame(rows, "doc_id bigint, text string")
