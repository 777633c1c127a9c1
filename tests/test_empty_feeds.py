"""Tests that every query handles empty input tables and returns its expected schema."""

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import write_archive
from tidehouse.plans.catalogue import discover_queries

EMPTY_INPUT_ROW_COUNTS = {"match_window_sweep": 20}
SCHEMA_FILE = Path(__file__).with_name("result_schemas.txt")
SCHEMAS = dict(line.split(": ") for line in SCHEMA_FILE.read_text().splitlines())


@pytest.mark.parametrize("name", discover_queries())
def test_query_on_empty_tables(spark, tmp_path, name):
    result_df = discover_queries()[name](spark, write_archive(tmp_path))
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    if name in SCHEMAS:
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(SCHEMAS[name]).simpleString()
        )
