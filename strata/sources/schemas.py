"""Positional layouts of the six extracts and their raw tables.

Files bind by position: field i of a line lands in column i, whatever the
header says. The column spellings ``cst_material_status`` and ``maintance``
are the source system's own and are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str  # "string", "int", "bigint" or "date"
    max_length: int = 50


@dataclass(frozen=True)
class ExtractSpec:
    table: str
    fields: tuple[FieldSpec, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, _SPARK_TYPES[f.kind], True) for f in self.fields])

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
}

S, I, L, D = "string", "int", "bigint", "date"

# Raw layouts of the six extracts, in file field order. Text is at most 50
# characters, gender at most 10.
EXTRACTS: dict[str, ExtractSpec] = {
    spec.table: spec
    for spec in (
        ExtractSpec(
            "crm_cust_info",
            (
                FieldSpec("cst_id", L),
                FieldSpec("cst_key", S),
                FieldSpec("cst_firstname", S),
                FieldSpec("cst_lastname", S),
                FieldSpec("cst_material_status", S),
                FieldSpec("cst_gndr", S),
                FieldSpec("cst_create_date", D),
            ),
        ),
        ExtractSpec(
            "crm_prd_info",
            (
                FieldSpec("prd_id", L),
                FieldSpec("prd_key", S),
                FieldSpec("prd_name", S),
                FieldSpec("prd_cost", I),
                FieldSpec("prd_line", S),
                FieldSpec("prd_start_dt", D),
                FieldSpec("prd_end_dt", D),
            ),
        ),
        ExtractSpec(
            "crm_sales_details",
            (
                FieldSpec("sls_ord_num", S),
                FieldSpec("sls_prd_key", S),
                FieldSpec("sls_cust_id", L),
                FieldSpec("sls_order_dt", I),
                FieldSpec("sls_ship_dt", I),
                FieldSpec("sls_due_dt", I),
                FieldSpec("sls_sales", I),
                FieldSpec("sls_quantity", I),
                FieldSpec("sls_price", I),
            ),
        ),
        ExtractSpec(
            "erp_cust_az12",
            (FieldSpec("cid", S), FieldSpec("bdate", D), FieldSpec("gen", S, 10)),
        ),
        ExtractSpec("erp_loc_a101", (FieldSpec("cid", S), FieldSpec("cntry", S))),
        ExtractSpec(
            "erp_px_cat_g1v2",
            (FieldSpec("id", S), FieldSpec("cat", S), FieldSpec("subcat", S), FieldSpec("maintance", S)),
        ),
    )
}

RAW_SCHEMAS: dict[str, T.StructType] = {name: spec.schema for name, spec in EXTRACTS.items()}

RAW_TABLES: tuple[str, ...] = tuple(EXTRACTS)
