"""An orphan, a repeated key or a missing value in staged tables stops a load before it is visible."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import load
from tidemark.plans.audit import StoreIntegrityError, verify_store
from tidemark.plans.reports import stored_prices
from tidemark.session import fresh_dir

DELIVERY = "seq long, name string, asof date, volume long, close_usd double, sector_level1 string, sector_level2 string"


def delivery(spark, number, rows):
    rows = [(i, name, dt.date(2024, month, 2), 5, 1.5, sector, "x") for i, (name, month, sector) in enumerate(rows)]
    return load.rows_batch(spark.createDataFrame(rows, DELIVERY), number, str(number))


def written(df):
    folder = fresh_dir(df.sparkSession, "altered")
    df.write.parquet(folder)
    return folder


def test_broken_references_and_keys_stop_a_load(spark):
    store = jobs.new_store(spark)
    load.apply_run(store, delivery(spark, 1, [("Acorn", 1, "Energy"), ("Birch", 1, "Energy"), ("Cedar", 2, "Metals")]))
    staged = load.stage_run(store, delivery(spark, 2, [("Acorn", 3, "Energy"), ("Dogwood", 3, "Retail")]))
    companies, sectors, prices = store.companies(staged), store.sectors(staged), store.prices(staged)
    part = next(p for p in staged.prices if p.startswith("2024-03"))
    cases = {
        # Cedar has prices in a part that this load does not touch.
        "prices_company_fk": replace(staged, companies=[written(companies.where("name != 'Cedar'"))]),
        "companies_sector_fk": replace(staged, sectors=[written(sectors.where("sector_level1 != 'Retail'"))]),
        "prices_key_unique": replace(staged, prices=staged.prices | {part: written(store.prices(staged, [part]).union(
            store.prices(staged, [part]).where("volume = 5").limit(1)))}),
        "companies_name_unique": replace(staged, companies=[written(companies.withColumn(
            "name", F.when(F.col("name") == "Birch", "Acorn").otherwise(F.col("name"))))]),
        "not_null": replace(staged, sectors=[written(sectors.withColumn(
            "sector_level2", F.when(F.col("sector_level1") != "Retail", F.col("sector_level2"))))]),
    }
    for check, broken in cases.items():
        with pytest.raises(StoreIntegrityError) as stopped:
            load.publish_run(store, broken)
        assert stopped.value.violations[check] == 1, check
        assert store.manifest().version == 1 and stored_prices(store).count() == 3
    assert load.publish_run(store, staged) == 2 and stored_prices(store).count() == prices.count() == 5
    assert {r["violations"] for r in verify_store(store).collect()} == {0}
