"""Company spellings resolved to entities, and one price history for each entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.plans.names import name_forms
from tidemark.plans.reports import prices_full
from tidemark.plans.store import Store
from tidemark.session import fresh_dir


def look_alike_links(names: DataFrame, different: DataFrame) -> DataFrame:
    """Links (a, b) that join names of one normal form, without any pair listed in ``different (a, b)``.

    Not all pairs are emitted.  The name with the fewest different partners is linked to all
    others, which already joins these.  Only its different partners, few or none, are linked to
    every name as well.
    """
    forms = name_forms(names)
    apart = different.union(different.select("b", "a")).distinct()
    counts = apart.join(forms.withColumnRenamed("name", "a"), "a").join(
        forms.select(F.col("name").alias("b"), F.col("form").alias("_other")), "b").where("form = _other")
    counts = counts.groupBy(F.col("a").alias("name")).agg(F.count(F.lit(1)).alias("_n"))
    hubs = forms.join(counts, "name", "left").groupBy("form").agg(
        F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "name")).alias("_hub")).select("form", F.col("_hub.name").alias("a"))
    partners = hubs.join(apart, "a").select("form", "b").join(
        forms.select(F.col("name").alias("b"), "form"), ["b", "form"]).select("form", F.col("b").alias("a"))
    links = hubs.union(partners).join(forms.withColumnRenamed("name", "b"), "form").select("a", "b").where("a != b")
    return links.join(apart, ["a", "b"], "left_anti")


def entity_names(names: DataFrame, decisions: DataFrame) -> DataFrame:
    """(name, entity): names linked by look-alike merges and analysts' decisions, directly or through others.

    ``decisions`` gives one verdict (name_a, name_b, same_entity) per pair.  A pair that
    analysts call different is not linked by looking alike, but other links may still join it.
    An entity is named by its smallest name.
    """
    pairs = decisions.select(F.col("name_a").alias("a"), F.col("name_b").alias("b"), "same_entity")
    stored = names.select("name").distinct()
    same = pairs.where("same_entity").select("a", "b").join(stored.withColumnRenamed("name", "a"), "a", "left_semi").join(
        stored.withColumnRenamed("name", "b"), "b", "left_semi").select("a", "b")
    links = look_alike_links(stored, pairs.where("not same_entity").select("a", "b")).union(same)
    found = connected_components(links).select(F.col("node").alias("name"), "component")
    return stored.join(found, "name", "left").select("name", F.coalesce("component", "name").alias("entity"))


def conformed_prices(store: Store, decisions: DataFrame) -> DataFrame:
    """One price row per entity and day: (entity, asof, source_name, volume, close_usd, mktcap_usd, spellings).

    All values come from one spelling, the one that was delivered last for the day.  The table
    of names and entities and the prices are written below the shared folder.
    """
    m = store.manifest()
    folder = fresh_dir(store.spark, "conformed")
    entity_names(store.companies(m), decisions).write.parquet(f"{folder}/names")
    entities = store.spark.read.parquet(f"{folder}/names")
    # The line of the last delivery orders spellings that came in one file.
    lines = store.deliveries(m).groupBy("name", "asof").agg(F.max_by("seq", "run_id").alias("_seq"))
    rows = (prices_full(store, m).join(store.companies(m).select("company_id", "name"), "company_id")
            .join(lines, ["name", "asof"]).join(entities, "name"))
    values = F.struct("last_run_id", "_seq", F.col("name").alias("source_name"), "volume", "close_usd", "mktcap_usd")
    rows.groupBy("entity", "asof").agg(F.max(values).alias("_v"), F.count(F.lit(1)).alias("spellings")).select(
        "entity", "asof", "_v.source_name", "_v.volume", "_v.close_usd", "_v.mktcap_usd", "spellings"
    ).write.parquet(f"{folder}/prices")
    return store.spark.read.parquet(f"{folder}/prices")
