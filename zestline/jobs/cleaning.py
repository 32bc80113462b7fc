"""Cleaning jobs: each rebuilds one pre-silver table from all of its bronze table.

Every job replaces ``pre_silver/<dataset>`` in the lake (schema included) and
returns the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zestline.jobs.inputs import Inputs, lake_for
from zestline.sources.tables import Lake


def clean_and_store(spark: SparkSession, root: str, dataset: str, lake: Lake | str | None = None) -> DataFrame:
    out = lake_for(spark, lake, f"clean-{dataset}")
    return out.write(Inputs(spark, root).clean(dataset), "pre_silver", dataset)


def clean_salestransactions(spark: SparkSession, root: str, lake=None) -> DataFrame:
    """Typed sales lines, one per distinct sale line, each from its latest delivery."""
    return clean_and_store(spark, root, "salestransactions", lake)


def clean_customers(spark: SparkSession, root: str, lake=None) -> DataFrame:
    """Every distinct delivered customer version, typed, with its last line number."""
    return clean_and_store(spark, root, "customers", lake)


def clean_provider(spark: SparkSession, root: str, lake=None) -> DataFrame:
    """Suppliers, latest delivery of each distinct supplier row."""
    return clean_and_store(spark, root, "provider", lake)


def clean_ingredients(spark: SparkSession, root: str, lake=None) -> DataFrame:
    """Ingredients, latest delivery of each distinct row; repriced ones keep both prices."""
    return clean_and_store(spark, root, "ingredients", lake)


def clean_recipes(spark: SparkSession, root: str, lake=None) -> DataFrame:
    """Recipe rows with a missing heat process marked NA, repeated lines removed."""
    return clean_and_store(spark, root, "recipes", lake)


def clean_rawmaterialtype(spark: SparkSession, root: str, lake=None) -> DataFrame:
    """Raw material types as delivered, repeated lines removed."""
    return clean_and_store(spark, root, "rawmaterialtype", lake)


def clean_flavours(spark: SparkSession, root: str, lake=None) -> DataFrame:
    """Flavour catalogue rows, repeated lines removed."""
    return clean_and_store(spark, root, "flavours", lake)


def clean_stocks(spark: SparkSession, root: str, lake=None) -> DataFrame:
    """Stock counts, repeated lines removed."""
    return clean_and_store(spark, root, "stocks", lake)


def clean_ingredientsrawmaterial(spark: SparkSession, root: str, lake=None) -> DataFrame:
    """Ingredient to raw material links, repeated lines removed."""
    return clean_and_store(spark, root, "ingredientsrawmaterial", lake)
