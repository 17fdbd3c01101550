"""Find strings at edit distance 1 without comparing all pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    overlay,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from starmart.operators.frames import spread
from starmart.operators.joins import lookup_join


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return pairs of rows whose texts differ by one inserted, deleted or substituted code point.

    ``texts`` has a unique ``id``, a unique, non-empty ``text`` and any other columns. Each result
    row holds a pair as the structs ``a`` and ``b``, where ``a.text < b.text``.

    Two texts are one edit apart if deleting a character from one gives the other, or if deleting
    the same position from both gives the same text. Joining on fingerprints of those deletions
    yields false positives only on hash collisions, which the final filter removes.
    """
    fingerprints = _compute_fingerprints(texts)
    left = fingerprints.alias("left")
    right = fingerprints.alias("right")
    substitutions = left.join(right, ["position", "without"]).where(
        "left.id < right.id"
    )
    full_hashes = fingerprints.where("position = 0").select(
        "id", col("whole").alias("without")
    )
    deletions = left.join(full_hashes.alias("right"), "without")
    pair_exprs = ["left.id as first_id", "right.id as second_id", "position"]
    candidates = substitutions.selectExpr(*pair_exprs).union(
        deletions.selectExpr(*pair_exprs)
    )

    # Deleting any character of a run such as "ll" gives the same text, producing duplicate pairs.
    pairs = candidates.dropDuplicates(["first_id", "second_id"])
    records = texts.select("id", struct(*texts.columns))
    pairs = lookup_join(pairs, records.toDF("first_id", "first"), "first_id")
    pairs = lookup_join(pairs, records.toDF("second_id", "second"), "second_id")
    first = col("first.text")
    second = col("second.text")
    first_variant = overlay(first, lit(""), col("position") + 1, 1)
    second_variant = overlay(second, lit(""), col("position") + 1, 1)
    is_ordered = first < second
    return pairs.where(
        (first_variant == second_variant) | (first_variant == second)
    ).select(
        when(is_ordered, col("first")).otherwise(col("second")).alias("a"),
        when(is_ordered, col("second")).otherwise(col("first")).alias("b"),
    )


def _compute_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprint each text in full (``whole``) and with each ``position`` deleted (``without``).

    A fingerprint is the XOR of the hashes of all (position, character) pairs. Deleting a character
    leaves the prefix in place and shifts the suffix left by one, so a running XOR computes all
    deletions of a text in linear time.
    """
    exploded = posexplode(split("text", "")).alias("position", "letter")
    chars = spread(texts.select("id", "text"), "id").select("id", exploded)
    char_hash = xxhash64("position", "letter")
    shifted_hash = xxhash64(col("position") - 1, "letter")
    text_window = Window.partitionBy("id").orderBy("position")
    prefix_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_delta = bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(prefix_window)
    deletion_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(prefix_delta)
        .bitwiseXOR(char_hash)
    )
    return chars.select(
        "id",
        "position",
        bit_xor(char_hash).over(full_window).alias("whole"),
        deletion_hash.alias("without"),
    )
