"""Names that are nearly the same: a similarity join that compares no unrelated names."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.operators.quality import plain_name

OUTLINE = ("bits_a", "bits_b", "bits_c", "bits_d")


def letter_groups(name: Column, size: int = 3) -> Column:
    """The distinct runs of ``size`` characters in a name; a shorter name is its own only one."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - (size - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(name, i, F.lit(size))))


def similar_names(names: DataFrame, least: Decimal) -> DataFrame:
    """Pairs ``name_1`` < ``name_2`` of the distinct texts in ``names.name`` that share at least
    the part ``least`` of their letter groups, with their ``similarity``.

    Two such names have one of their rarest groups in common: a name with n groups shares at
    least ``least`` * n of them, so one lies among its n - ceil(least * n) + 1 rarest. Names meet
    on those groups only, and only if the groups that follow could still make them similar.

    Most names that meet are still different. Each carries an outline, a bit for every hashed
    group; two outlines never differ in more bits than the names do in groups, so most pairs are
    ruled out by their outlines, and only the others' letters are compared.
    """
    groups = names.select("name", F.explode(letter_groups(F.col("name"))).alias("group"))
    uses = groups.groupBy("group").agg(F.count("*").alias("uses"))
    bit = F.pmod(F.xxhash64("group"), F.lit(64 * len(OUTLINE)))
    ranked = groups.join(uses, "group").withColumn("bit", bit).groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct("uses", "group"))).alias("groups"),
        *[F.bit_or(F.when(F.floor(F.col("bit") / 64) == i, F.expr("shiftleft(1L, int(bit % 64))"))
                   .otherwise(F.lit(0).cast("long"))).alias(c) for i, c in enumerate(OUTLINE)])
    size = F.size("groups")
    rarest = F.slice("groups", F.lit(1), size - F.ceil(size * F.lit(least)).cast("int") + 1)
    keys = ranked.select("name", size.alias("size"), *OUTLINE,
                         F.posexplode(rarest).alias("place", "g"))
    # Far more pairs than names pass through the join, so its tasks are not merged by their input.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one, two = (keys.select(F.col("g.group").alias("group"), *[
        F.col(c).alias(f"{c}_{n}") for c in ("name", "size", "place", *OUTLINE)])
        .repartition(tasks, "group") for n in (1, 2))
    both = F.col("size_1") + F.col("size_2")
    shared = F.least(F.col("size_1") - F.col("place_1"), F.col("size_2") - F.col("place_2"))
    part, whole = least.as_integer_ratio()
    apart = reduce(Column.__add__, [
        F.bit_count(F.col(f"{c}_1").bitwiseXOR(F.col(f"{c}_2"))) for c in OUTLINE])
    # Of ``both`` groups, names that are apart in d share (both - d) / 2 and have (both + d) / 2.
    met = (one.join(two, "group")
           .where((both - apart) * whole >= (both + apart) * part)
           .where((shared * whole >= (both - shared) * part) & (F.col("name_1") < F.col("name_2")))
           .select("name_1", "name_2").distinct())
    # The groups are joined to the pairs left over: computed from the names, the comparison would
    # be moved into the join above and its cost to every pair that meets there.
    for n in (1, 2):
        met = met.join(ranked.select(F.col("name").alias(f"name_{n}"),
                                     F.col("groups.group").alias(f"groups_{n}")), f"name_{n}")
    similarity = (F.size(F.array_intersect("groups_1", "groups_2"))
                  / F.size(F.array_union("groups_1", "groups_2")))
    return met.select("name_1", "name_2", similarity.alias("similarity")).where(
        F.col("similarity") >= F.lit(float(least)))


def similar_records(records: DataFrame, key: str, name: str,
                    least: Decimal = Decimal("0.7")) -> DataFrame:
    """Pairs of records with different keys and similar names, the smaller key first.

    Case and extra white space do not count. Records without a key or name have no partner.
    """
    named = records.select(key, name).dropna().distinct().select(
        F.struct(key, name).alias("record"), plain_name(F.col(name)).alias("name"))
    texts = named.select("name").distinct()
    pairs = similar_names(texts, least).unionByName(texts.select(
        F.col("name").alias("name_1"), F.col("name").alias("name_2"),
        F.lit(1.0).alias("similarity")))
    one, two = (named.select(F.col("record").alias(f"r{n}"), F.col("name").alias(f"name_{n}"))
                for n in (1, 2))
    found = pairs.join(one, "name_1").join(two, "name_2").where(
        (F.col(f"r1.{key}") < F.col(f"r2.{key}"))
        | ((F.col(f"r1.{key}") > F.col(f"r2.{key}")) & (F.col("name_1") < F.col("name_2"))))
    first, second = F.least("r1", "r2"), F.greatest("r1", "r2")
    return found.select(first[key].alias(f"{key}_1"), first[name].alias(f"{name}_1"),
                        second[key].alias(f"{key}_2"), second[name].alias(f"{name}_2"),
                        "similarity")
