"""The delivered datasets and the cleaning rules that attach to them.

Rules attach to datasets by name. A dataset without a rule gets typed lineage
and removal of repeated lines only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

BRONZE_SUFFIX = "_bronze"

LINEAGE_TEXT = ["load_date", "generation_date", "batch_number", "source_file"]
ROW_COLUMN = "source_row"

# Business columns of the sales lines, in delivery order; a sale line is one
# distinct tuple of these.
SALES_COLUMNS = [
    "transaction_id", "customer_id", "flavour_id", "quantity_liters", "transaction_date",
    "country", "town", "postal_code", "amount_dollar",
]
CUSTOMER_TRACKED = ["name", "location_city", "location_country"]


@dataclass(frozen=True)
class Rule:
    """Cleaning steps for one dataset."""

    dataset: str
    keep_last_by: tuple[str, ...] = ()
    parse_sale_time: bool = False
    fill_text: dict = field(default_factory=dict)
    drop: tuple[str, ...] = ()
    keep_greatest_row: bool = False


# Per-dataset rules: sales parse their timestamp and keep the latest delivery
# of each sale line; recipes mark a missing heat process as NA; customers drop
# the exported row index and keep every distinct version; providers and
# ingredients keep the latest delivery of each distinct row.
RULES = [
    Rule("salestransactions", keep_last_by=tuple(SALES_COLUMNS), parse_sale_time=True),
    Rule("recipes", fill_text={"heat_process": "NA"}),
    Rule("customers", drop=("index",), keep_greatest_row=True),
    Rule("provider", keep_last_by=("provider_id", "name", "location_city", "location_country")),
    Rule("ingredients", keep_last_by=(
        "ingredient_id", "name", "chemical_formula", "molecular_weight", "cost_per_gram", "provider_id")),
]

# Business columns and types of the delivered datasets' bronze tables, in
# delivery order; a load creating one of these tables uses these types.
BRONZE_COLUMNS = {
    "salestransactions": [("transaction_id", "bigint"), ("customer_id", "bigint"), ("flavour_id", "bigint"),
                          ("quantity_liters", "bigint"), ("transaction_date", "string"), ("country", "string"),
                          ("town", "string"), ("postal_code", "string"), ("amount_dollar", "double")],
    "customers": [("index", "bigint"), ("customer_id", "bigint"), ("name", "string"),
                  ("location_city", "string"), ("location_country", "string")],
    "provider": [("provider_id", "bigint"), ("name", "string"), ("location_city", "string"),
                 ("location_country", "string")],
    "ingredients": [("ingredient_id", "bigint"), ("name", "string"), ("chemical_formula", "string"),
                    ("molecular_weight", "double"), ("cost_per_gram", "double"), ("provider_id", "bigint")],
    "recipes": [("recipe_id", "bigint"), ("flavour_id", "bigint"), ("ingredient_id", "bigint"),
                ("quantity_grams", "bigint"), ("heat_process", "string")],
    "rawmaterialtype": [("raw_material_type_id", "bigint"), ("name", "string")],
    "flavours": [("flavour_id", "bigint"), ("name", "string"), ("flavour_family", "string")],
    "stocks": [("stock_id", "bigint"), ("ingredient_id", "bigint"), ("quantity_grams", "bigint"),
               ("warehouse", "string")],
    "ingredientsrawmaterial": [("ingredient_rawmaterial_id", "bigint"), ("ingredient_id", "bigint"),
                               ("raw_material_type_id", "bigint")],
}

# The nine datasets of the business, with the declared key of each silver table.
DATASET_KEYS = {
    "flavours": "flavour_id",
    "customers": "customer_id",
    "ingredients": "ingredient_id",
    "ingredientsrawmaterial": "ingredient_rawmaterial_id",
    "provider": "provider_id",
    "rawmaterialtype": "raw_material_type_id",
    "recipes": "recipe_id",
    "salestransactions": "transaction_id",
    "stocks": "stock_id",
}
DATASETS = list(DATASET_KEYS)

# The seven silver tables that are plain copies of their pre-silver tables.
SNAPSHOT_DATASETS = ["flavours", "ingredients", "ingredientsrawmaterial", "provider",
                     "rawmaterialtype", "recipes", "stocks"]


def rules_for(table_name: str) -> list[Rule]:
    dataset = table_name.lower().removesuffix(BRONZE_SUFFIX)
    return [rule for rule in RULES if rule.dataset == dataset]


def bronze_name(dataset: str) -> str:
    return f"{dataset}{BRONZE_SUFFIX}"
