"""Newer data editions that overlap and correct the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.operators.cleaning import clean
from crashgrid.operators.regions import region_risk
from crashgrid.plans import layers as L
from crashgrid.sources.layers import read_layer, write_layer


#: Places of the map that tells which keys an edition may hold: 32 MB as bits, whatever its size.
KEY_PLACES = 2**28


def _may_hold(rows: DataFrame, edition: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_held``: false only if the edition surely doesn't hold the row's key.

    Each key of the edition sets one bit of a map small enough to send to every task.
    """
    place = F.pmod(F.xxhash64(key), F.lit(KEY_PLACES)) + 1
    bits = edition.select(F.bitmap_bucket_number(place).alias("_part"), F.bitmap_bit_position(place).alias("_bit"))
    known = bits.repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (bit % 8 + 1).cast("int"))) != 0, F.lit(False))
    return rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(known), "_part", "left").select(*rows.columns, held.alias("_held"))


def take_edition(stored: DataFrame, edition: DataFrame, key: str = "ID", by: str | None = None) -> DataFrame:
    """The stored rows brought up to date with a newer edition.

    A key that occurs in the edition loses all its stored rows and gets all its new ones, so
    taking the same edition again changes nothing. Stored rows with a null key stay. Only rows
    whose key the edition may hold are shuffled to look for it; the others stay where they are.
    With ``by``, the new rows are gathered by that column, as the stored ones are expected to be.
    """
    marked = _may_hold(stored, edition, key)
    untouched = marked.where(~F.col("_held")).drop("_held")
    others = marked.where("_held").join(edition.select(key).distinct(), key, "left_anti").select(stored.columns)
    new = others.unionByName(edition)
    return untouched.unionByName(new.hint("rebalance", by) if by else new)


def update_typed_layer(spark: SparkSession, stored_path: str, edition: DataFrame, updated_path: str) -> DataFrame:
    """Write the typed layer at ``stored_path``, brought up to date, to ``updated_path`` and read it back.

    The stored layer is never changed. A run that was stopped can be repeated, and leaves one
    complete copy.
    """
    if stored_path.rstrip("/") == updated_path.rstrip("/"):
        raise ValueError("the updated layer needs a folder of its own")
    schema = L.layer_schema(spark, "typed")
    write_layer(take_edition(read_layer(spark, stored_path, schema), edition, by="State"), updated_path, gathered=True)
    return read_layer(spark, updated_path, schema)


def county_risk_change(spark: SparkSession, base_dir: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Incidents and high-risk share per county in two typed layers.

    A county without incidents in one of them has a count of 0 and a null share there.
    """

    def risk(typed: DataFrame, name: str) -> DataFrame:
        pairs = L.county_pairs(spark, base_dir, clean(typed).select(*L.POINT_COLUMNS))
        return region_risk(pairs, ("geoid",)).select("geoid", F.col("n_accidents").alias(f"n_{name}"), F.col("high_risk_rate").alias(f"high_risk_rate_{name}"))

    both = risk(before, "before").join(risk(after, "after"), "geoid", "full")
    return both.fillna(0, ["n_before", "n_after"]).select("geoid", "n_before", "high_risk_rate_before", "n_after", "high_risk_rate_after")
