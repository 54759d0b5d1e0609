"""Creature catalogue: clean three differently broken sources, type and merge them,
impute missing statistics, and score match-ups.

Catalogue sources arrive as all-string tables, each with its own defects:
wrong letter case, '/' typed for 'u', a species suffix whose accent was
mis-encoded, and rows with no value at all. Statistics arrive with a
missing ``hp`` or a zero ``total_points``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_TYPES = {
    "pokedex_number": "int", "name": "string", "generation": "int", "status": "string",
    "species": "string", "type": "string", "height_m": "double", "weight_kg": "double", "image": "string",
}

# Cleaning rules a source may need, applied in the listed order.
RULES = {
    "title_case_name": lambda df: df.withColumn("name", F.initcap("name")),
    "u_for_slash": lambda df: df.withColumn("name", F.translate("name", "/", "u")),
    "drop_empty_rows": lambda df: df.dropna(how="all"),
}


def strip_species_suffix(suffix: str) -> Callable[[DataFrame], DataFrame]:
    """A rule that removes ``suffix`` from species, as it stands in the source, mis-encoded or not."""
    return lambda df: df.withColumn("species", F.replace(F.col("species"), F.lit(suffix), F.lit("")))


def clean_source(df: DataFrame, rules: list[str | Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply rules in order: names in ``RULES``, or functions of the table."""
    for r in rules:
        df = r(df) if callable(r) else RULES[r](df)
    return df


def merge_catalog(sources: list[tuple[DataFrame, list]], stats: DataFrame | None = None) -> DataFrame:
    """Clean each source by its rules, union them by name, type the columns and
    left-join the statistics on the catalogue number (text that is not a number gives null)."""
    out = None
    for df, rules in sources:
        c = clean_source(df, rules).select(*CATALOG_TYPES)
        out = c if out is None else out.unionByName(c)
    typed = out.select(*[F.col(c).try_cast(t).alias(c) for c, t in CATALOG_TYPES.items()])
    if stats is None:
        return typed
    return typed.join(stats.withColumnRenamed("id", "pokedex_number"), "pokedex_number", "left")


STAT_PARTS = ["attack", "defense", "sp_attack", "sp_defense", "speed"]


def impute_stats(stats: DataFrame) -> DataFrame:
    """A null hp becomes the total minus the other five; then a zero total becomes the sum of all six."""
    others = sum((F.col(c) for c in STAT_PARTS[1:]), F.col(STAT_PARTS[0]))
    step1 = stats.withColumn("hp", F.when(F.col("hp").isNull(), F.col("total_points") - others)
                             .otherwise(F.col("hp")))
    return step1.withColumn("total_points", F.when(F.col("total_points") == 0, F.col("hp") + others)
                            .otherwise(F.col("total_points")))


def score_matchups(pairs: DataFrame, creatures: DataFrame, multipliers: DataFrame) -> DataFrame:
    """1 when the first creature of a pair wins, else 0.

    ``pairs`` has (my_id, enemy_id); ``creatures`` (id, type, attack, defence);
    ``multipliers`` (id, against_type, multiplier), a creature's factor
    against a type. With m = my factor against the enemy's type, the first
    wins when attack/m - enemy defence*m > enemy attack*m - defence/m.
    A zero factor, an unknown first creature or any null term scores 0;
    pairs whose enemy is unknown or has no type are dropped.
    """
    enemy = creatures.filter(F.col("type").isNotNull()).select(
        F.col("id").alias("enemy_id"), F.col("type").alias("enemy_type"),
        F.col("attack").alias("_ea"), F.col("defence").alias("_ed"))
    mine = creatures.select(F.col("id").alias("my_id"), F.col("attack").alias("_ma"),
                            F.col("defence").alias("_md"), F.lit(True).alias("_known"))
    m = multipliers.select(F.col("id").alias("my_id"), F.col("against_type").alias("enemy_type"),
                           F.col("multiplier").alias("_m"))
    j = (pairs.select("my_id", "enemy_id").join(enemy, "enemy_id", "inner")
         .join(mine, "my_id", "left").join(m, ["my_id", "enemy_type"], "left"))
    a, d, ea, ed, mm = (F.col(c).cast("double") for c in ("_ma", "_md", "_ea", "_ed", "_m"))
    wins = F.col("_known") & (mm > 0) & ((a / mm - ed * mm) > (ea * mm - d / mm))
    return j.select("my_id", "enemy_id", "enemy_type",
                    F.when(F.coalesce(wins, F.lit(False)), 1).otherwise(0).cast("int").alias("result"))
