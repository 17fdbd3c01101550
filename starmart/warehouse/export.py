"""Export the fact table to CSV for downstream consumers."""

from pyspark.sql import DataFrame

from starmart.model import star
from starmart.sources.tables import TableFolder


def export_fact(warehouse: TableFolder, target: TableFolder) -> DataFrame:
    """Export the full fact table as ``fact_sales.csv`` and return the rows of the exported files.

    If the fact table does not exist, an empty one is created and only the header is exported.
    """
    warehouse.ensure(star.FACT.name)
    return target.export_csv(
        star.FACT.name, warehouse[star.FACT.name].select(*star.FACT_COLUMNS)
    )
