"""Market basket analysis of albums that are bought together."""

from pyspark.sql import DataFrame

from starmart.operators.cooccurrence import frequent_pairs
from starmart.plans.star import SourceStar
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables


def find_album_pairs(source: Tables, min_support_count: int) -> DataFrame:
    """Return album pairs that share at least ``min_support_count`` invoices, with their ``lift``."""
    items_df = (
        SourceStar(source).sales("invoice_id", "album_id").where("album_id is not null")
    )
    items_df = materialize(items_df.distinct().toDF("basket", "item"), "baskets")
    pairs_df = frequent_pairs(items_df, min_support_count)
    return pairs_df.withColumnsRenamed({"item_a": "album_a", "item_b": "album_b"})
