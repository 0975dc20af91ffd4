"""Records that probably mean the same thing: mistyped vehicle numbers and crashes entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import (
    VIN_CHECK_DIGITS,
    VIN_LETTER_VALUES,
    VIN_LETTERS,
    VIN_PATTERN,
    VIN_WEIGHTS,
    vin_status,
    vin_sum,
)
from crashlens.plans.quality import valid_vin_units, vin_validation
from crashlens.sources.tables import crash_tables
from crashlens.storage import redealt, stored

VIN_LENGTH = 17
_VALUES = {str(d): d for d in range(10)} | {c: int(v) for c, v in zip(VIN_LETTERS, VIN_LETTER_VALUES)}


def _fitting(place: int, rest: int) -> str:
    """The characters that add ``rest`` (mod 11) to the check sum at ``place``; the check digit itself settles the sum."""
    if place == VIN_WEIGHTS.index(0):
        return VIN_CHECK_DIGITS[-rest % 11]
    return "".join(c for c, value in _VALUES.items() if VIN_WEIGHTS[place] * value % 11 == rest)


def valid_vins_one_edit_away(vins: DataFrame) -> DataFrame:
    """(VIN, valid_vin): every valid VIN that one replaced, added or lost character makes of a malformed one.

    With one character open, the check digit leaves at most four that fit, so a number has some fifty
    such neighbours, and only those with one wrong character or a wrong length by one have any.  The same one may be listed twice.
    """
    place, length = F.col("place"), F.length("VIN")
    at = lambda last: F.explode(F.sequence(F.lit(1), F.lit(last))).alias("place")
    before = F.substring("VIN", F.lit(1), place - 1)

    # One character is wrong or was lost: what stands around it, with a zero in its place.
    after = F.substring("VIN", place + length - (VIN_LENGTH - 1), F.lit(VIN_LENGTH))
    open_ones = vins.where(length.isin(VIN_LENGTH - 1, VIN_LENGTH)).select("VIN", at(VIN_LENGTH))
    open_ones = open_ones.select("VIN", "place", before.alias("before"), after.alias("after"))
    open_ones = open_ones.withColumn("filled", F.concat("before", F.lit("0"), "after")).where(F.col("filled").rlike(VIN_PATTERN))
    check = F.instr(F.lit(VIN_CHECK_DIGITS), F.substring("filled", VIN_WEIGHTS.index(0) + 1, 1)) - 1
    table = F.lit([_fitting(p, rest) for p in range(VIN_LENGTH) for rest in range(11)])
    signs = F.get(table, (place - 1) * 11 + F.pmod(check - vin_sum("filled"), F.lit(11)))
    signs = open_ones.where(check >= 0).select("VIN", "before", "after", signs.alias("signs")).where("signs <> ''")
    mended = signs.select("VIN", "before", "after", F.explode(F.split("signs", "")).alias("sign"))
    mended = mended.select("VIN", F.concat("before", "sign", "after").alias("valid_vin"))

    longer = vins.where(length == VIN_LENGTH + 1).select("VIN", at(VIN_LENGTH + 1))
    shortened = longer.select("VIN", F.concat(before, F.substring("VIN", place + 1, F.lit(VIN_LENGTH))).alias("valid_vin"))
    return mended.union(shortened).where(vin_status("valid_vin") == "valid")


def mistyped_vins(units: DataFrame) -> DataFrame:
    """For each malformed VIN the valid ones that one replaced, added or lost character turns it into.

    The few malformed VINs name all their valid neighbours, which are looked up among the
    valid ones in the table; these are read once each, and no VIN is compared with all others.  Malformed are VINs of a
    wrong length, with a character that no VIN has, or with a wrong check digit;
    placeholders are not.
    Columns: VIN, valid_vin, rows, valid_rows (unit rows with either); valid_vin and
    valid_rows are NULL for a malformed VIN without a match.
    """
    vins = stored(vin_validation(units), "vins")
    suspects = vins.where(~F.col("status").isin("valid", "placeholder")).drop("status")
    valid = vins.where("status = 'valid'").select(F.col("VIN").alias("valid_vin"), F.col("rows").alias("valid_rows"))
    pairs = valid_vins_one_edit_away(suspects).join(valid, "valid_vin").select("VIN", "valid_vin", "valid_rows").distinct()
    return suspects.join(pairs, "VIN", "left").select("VIN", "valid_vin", "rows", "valid_rows")


def crashes_entered_twice(units: DataFrame, damages: DataFrame, likeness: float = 0.5) -> DataFrame:
    """Pairs of crashes that share a vehicle and at least ``likeness`` of their vehicles and damaged property.

    A crash is the set of its valid VINs and its texts of damaged property; the likeness of
    two is the share of common members among all members of either.  Members are ranked, the rarest
    VINs first.  The first common VIN of a pair leaves each crash only its later members to
    share, which bounds the size of the other crash.  Crashes meet at a VIN and a size
    that both bounds allow, so a number that stands in very many crashes only pairs
    those that can be alike.
    Columns: CRASH_ID, other_crash_id (the greater), shared_vins, shared_properties, likeness.
    """
    vins = valid_vin_units(units).where("CRASH_ID is not null").select("CRASH_ID", "VIN").distinct()
    holders = redealt(vins.groupBy("VIN").agg(F.count(F.lit(1)).alias("crashes")), "VIN")
    members = vins.join(holders, "VIN").groupBy("CRASH_ID").agg(F.array_sort(F.collect_list(F.struct("crashes", "VIN"))).alias("vins"))
    # Crashes that share none of their vehicles are out.
    members = members.where(F.element_at("vins", -1)["crashes"] > 1)
    texts = damages.where("DAMAGED_PROPERTY is not null").groupBy("CRASH_ID").agg(F.collect_set("DAMAGED_PROPERTY").alias("properties"))
    none = F.lit([]).cast("array<string>")
    sets = members.join(texts, "CRASH_ID", "left").withColumn("properties", F.coalesce("properties", none))
    sets = stored(sets.withColumn("size", F.size("vins") + F.size("properties")), "crash-members")

    # With at most m members left to share, the other crash has at most (1 + 1 / likeness) * m - size members.
    left = F.col("size") - F.col("place")
    most = F.floor((1 + 1 / likeness) * left + 1e-9) - F.col("size")
    placed = sets.select("CRASH_ID", "size", F.posexplode("vins").alias("place", "vin")).where("vin.crashes > 1")
    placed = placed.select("CRASH_ID", "size", F.col("vin.VIN").alias("VIN"), most.cast("int").alias("most"))
    smaller = placed.where("most >= size").withColumn("other_size", F.explode(F.sequence("size", "most")))
    other = placed.select(F.col("CRASH_ID").alias("other"), F.col("size").alias("other_size"), "VIN", F.col("most").alias("other_most"))
    met = smaller.join(other, ["VIN", "other_size"]).where("size <= other_most and (size < other_size or CRASH_ID < other)")
    pairs = met.select(F.least("CRASH_ID", "other").alias("CRASH_ID"), F.greatest("CRASH_ID", "other").alias("other_crash_id")).distinct()

    named = sets.select("CRASH_ID", F.transform("vins", lambda v: v["VIN"]).alias("vins"), "properties", "size")
    others = named.toDF("other_crash_id", "other_vins", "other_properties", "other_size")
    both = pairs.join(named, "CRASH_ID").join(others, "other_crash_id")
    counted = both.select(
        "CRASH_ID", "other_crash_id",
        F.size(F.array_intersect("vins", "other_vins")).cast("bigint").alias("shared_vins"),
        F.size(F.array_intersect("properties", "other_properties")).cast("bigint").alias("shared_properties"),
        (F.col("size") + F.col("other_size")).alias("members"),
    )
    shared = F.col("shared_vins") + F.col("shared_properties")
    return counted.withColumn("likeness", shared / (F.col("members") - shared)).drop("members").where(F.col("likeness") >= likeness)


def mistyped_vins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mistyped_vins(crash_tables(spark, data_dir).units)


def crashes_entered_twice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return crashes_entered_twice(t.units, t.damages)
