"""Integrity checks for the fact table and for database constraints that file storage does not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import unpivot_values, literal_frame, union_all
from tillhouse.schemas import (
    BUSINESS_KEYS,
    DIMENSION_KEYS,
    LONG,
    STAR_TABLES,
    TEXT,
    schema_of,
)

# The only nullable columns in the star schema.
NULLABLE_COLUMNS = (
    "effective_to",
    "quantity",
    "unitprice",
    "line_amount",
    "line_count",
)

CONSTRAINTS = (
    *(
        (table, check)
        for table in STAR_TABLES
        for check in ("primary_key", "business_key", "not_null")
    ),
    ("dim_product", "period"),
    *(("fact_sales", key) for key in DIMENSION_KEYS.values()),
)


def _any_null(columns: list[str]) -> str:
    return " or ".join(f"`{name}` is null" for name in columns)


def fact_checks(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Count ``violations`` for each of the three checks that facts must pass before publishing."""
    periods = versions.selectExpr(
        "product_key as _version", "effective_from", "effective_to"
    )
    checks = {
        "null_keys": F.expr(f"count_if({_any_null(list(DIMENSION_KEYS.values()))})"),
        "orphan_product": F.expr("count_if(_version is null)"),
        "wrong_version": F.expr(
            "count_if(invoicedate < effective_from or invoicedate >= effective_to)"
        ),
    }
    joined = facts.join(periods, F.expr("product_key = _version"), "left")
    return joined.agg(unpivot_values(checks, "check_name", "violations"))


def get_boundary_facts(facts: DataFrame) -> DataFrame:
    """Return two representative rows per product key that pass ``fact_checks`` if and only if all its facts do.

    The rows hold the earliest and latest sale timestamps. A foreign key is null if it is null in any of those facts.
    """
    foreign_keys = [key for key in DIMENSION_KEYS.values() if key != "product_key"]
    return facts.groupBy("product_key").agg(
        *(
            F.expr(f"if(any({key} is null), null, min({key})) as {key}")
            for key in foreign_keys
        ),
        F.expr("explode(array(min(invoicedate), max(invoicedate))) as invoicedate"),
    )


def _key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find primary and foreign key violations in one shuffle by counting each key's rows and references."""
    table_names = list(STAR_TABLES)
    primary_keys = [STAR_TABLES[table].names[0] for table in table_names]
    primary_key_dfs = [
        tables[table].selectExpr(
            f"{index} as _table", f"{primary_keys[index]} as _key", "true as _owns"
        )
        for index, table in enumerate(table_names)
    ]
    stack_args = ", ".join(
        f"{table_names.index(table)}, {key}" for table, key in DIMENSION_KEYS.items()
    )
    foreign_key_df = tables["fact_sales"].selectExpr(
        f"stack({len(DIMENSION_KEYS)}, {stack_args}) as (_table, _key)",
        "false as _owns",
    )
    return (
        union_all([*primary_key_dfs, foreign_key_df.filter("_key is not null")])
        .groupBy("_table", "_key")
        .agg(
            F.expr("count_if(_owns) as owners"), F.expr("count_if(not _owns) as users")
        )
        .filter("owners != 1 or _key is null")
        .withColumns(
            {
                "_name": F.get(F.lit(table_names), "_table"),
                "_column": F.get(F.lit(primary_keys), "_table"),
            }
        )
        .selectExpr(
            "if(owners = 0, 'fact_sales', _name) as table_name",
            "if(owners = 0, _column, 'primary_key') as check_name",
            "if(owners = 0, users, owners) as violations",
        )
    )


def _row_violations(table: str, df: DataFrame) -> DataFrame:
    required_cols = [name for name in df.columns if name not in NULLABLE_COLUMNS]
    checks = {
        "business_key": F.expr("if(count(*) > 1, count(*), 0)"),
        "not_null": F.expr(f"count_if({_any_null(required_cols)})"),
    }
    if table == "dim_product":
        checks["period"] = F.expr("count_if(effective_to <= effective_from)")
    return (
        df.groupBy(*BUSINESS_KEYS[table])
        .agg(unpivot_values(checks, "check_name", "violations"))
        .filter("violations > 0")
        .selectExpr(f"'{table}' as table_name", "check_name", "violations")
    )


def constraint_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each declared constraint on the six star schema tables."""
    zero_counts = literal_frame(
        tables["fact_sales"].sparkSession,
        [(table, check, 0) for table, check in CONSTRAINTS],
        schema_of(table_name=TEXT, check_name=TEXT, violations=LONG),
    )
    violation_dfs = [
        _key_violations(tables),
        *(_row_violations(table, tables[table]) for table in STAR_TABLES),
    ]
    counts = union_all([zero_counts, *violation_dfs])
    return counts.groupBy("table_name", "check_name").agg(
        F.sum("violations").alias("violations")
    )


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and the maximum of its first column as ``highest_key``."""
    return union_all(
        df.selectExpr(
            f"'{name}' as table_name",
            "count(*) as row_count",
            f"max({df.columns[0]}) as highest_key",
        )
        for name, df in tables.items()
    )
