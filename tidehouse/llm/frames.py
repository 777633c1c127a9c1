"""DataFrame transformations shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.llm.expressions import identity
from tidehouse.operators.sequences import sum_before, with_running
from tidehouse.storage.scratch import materialize

_FIELDS_COL = "#fields"
_ROW_COL = "#row"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of downstream use."""
    computed = df.select("*", F.explode(F.array(struct_col)).alias(_FIELDS_COL))
    names = computed.schema[_FIELDS_COL].dataType.names
    return computed.withColumns(
        {name: F.col(_FIELDS_COL)[name] for name in names}
    ).drop(_FIELDS_COL)


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row ID and materialize the result so IDs are stable across task retries."""
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))


def with_global_rank(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a consecutive, zero-based `rank` by `order_by`. Tied rows are spread across tasks too."""
    indexed = with_row_ids(df, _ROW_COL)
    return with_running(
        indexed, [], [*order_by, _ROW_COL], rank=sum_before(F.lit(1))
    ).drop(_ROW_COL)


def select_one_row_per_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `identity` in `identities`."""
    keyed_docs = docs.select(identity().alias("identity"), F.struct("*").alias("row"))
    # Partial aggregation drops duplicates before the shuffle, and the join reuses the partitioning.
    deduplicated = keyed_docs.groupBy("identity").agg(F.first("row").alias("row"))
    return deduplicated.join(identities, "identity", "left_semi").select("row.*")
