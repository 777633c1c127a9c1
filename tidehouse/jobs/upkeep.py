"""Compact tables updated by streaming jobs without interrupting writers or readers."""

from pyspark.sql import DataFrame, SparkSession

from tidehouse.storage.files import Location
from tidehouse.storage.keyed import LayeredTable
from tidehouse.storage.tables import VersionedTable

_REPORT_SCHEMA = (
    "table_path string, row_count long, layers_before int, layers_after int, "
    "obsolete_folders array<string>"
)
_SEARCH_DEPTH = 3


def compact_tables(spark: SparkSession, folder: str, min_layers: int = 2) -> DataFrame:
    """Compact every keyed or dated table up to three levels below `folder`.

    Returns a report with one row per table, including the folders that the current version no
    longer references. These are not deleted, since in-flight readers may still need them; a
    retention job can remove them later.
    """
    root, report = Location(spark, folder), []
    for depth in range(_SEARCH_DEPTH + 1):
        for journal_path in root.matching("*/" * depth + "journal"):
            table_path = journal_path.removesuffix("journal").rstrip("/")
            if "keys" in VersionedTable(spark, (root / table_path).path).properties():
                table = LayeredTable(spark, (root / table_path).path)
                layers_before = table.layer_count()
                table.compact(min_layers)
                row_count = table.read().count()
                layers_after = table.layer_count()
                report.append(
                    (
                        table_path,
                        row_count,
                        layers_before,
                        layers_after,
                        table.obsolete_folders(),
                    )
                )
    return spark.createDataFrame(report, _REPORT_SCHEMA)
