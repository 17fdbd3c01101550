"""Entity resolution: find merge candidates that exact deduplication misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    lit,
    regexp_replace,
    trim,
    when,
)

from starmart.functions.text import ascii_lower
from starmart.model import shop
from starmart.operators.components import connected_components
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.joins import lookup_join
from starmart.operators.typos import find_one_edit_pairs
from starmart.sources.scratch import materialize


def group_linked_accounts(customers_df: DataFrame) -> DataFrame:
    """Group raw customer rows that are transitively linked by shared emails or phone numbers.

    Each account is linked only to the lowest ID with the same contact. A placeholder number shared
    by a million accounts therefore produces a million edges rather than one edge per pair.
    """
    email = ascii_lower(regexp_replace("email", r"\p{IsWhite_Space}+", ""))
    phone = regexp_replace("phone", "[^0-9]+", "")
    valid_contacts = array(when(email.contains("@"), email), when(phone != "", phone))
    accounts_df = deduplicate_by_key(customers_df, shop.CUSTOMER, ["phone", "email"])
    accounts_df = materialize(
        accounts_df.select("customer_id", valid_contacts.alias("contacts")), "accounts"
    )

    contacts_df = accounts_df.select(
        "customer_id", explode("contacts").alias("contact")
    ).dropna()
    contact_stats_df = contacts_df.groupBy("contact").agg(
        F.min("customer_id").alias("first_id"), count("*").alias("accounts")
    )
    edges_df = lookup_join(
        contacts_df, contact_stats_df.where("accounts > 1"), "contact", "inner"
    )
    components_df = connected_components(edges_df.select("customer_id", "first_id"))
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members_df = lookup_join(components_df, groups_df, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return accounts_df.join(members_df, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_similar_artist_names(artists_df: DataFrame) -> DataFrame:
    """Find name pairs one edit apart in raw artist rows, ignoring outer spaces and ASCII case."""
    names_df = (
        deduplicate_by_key(artists_df, shop.ARTIST)
        .groupBy(ascii_lower(trim("artist_name")).alias("text"))
        .agg(F.min("artist_id").alias("id"), count("*").alias("ids"))
        .where("text != ''")
    )
    return find_one_edit_pairs(materialize(names_df, "artist-names")).selectExpr(
        "a.text as name_a",
        "b.text as name_b",
        "a.id as artist_a",
        "b.id as artist_b",
        "a.ids as count_a",
        "b.ids as count_b",
    )
