"""DuckDB reference SQL for individual load steps and star schema checks, written for readability rather than scale."""

from tillhouse.queries.history_sql import COVERS_SALE
from tillhouse.queries.staging_sql import CALENDAR_ATTRIBUTES
from tillhouse.schemas import BUSINESS_KEYS, DIMENSION_KEYS, STAR_TABLES, STORED_TABLES

SALE = "invoiceno, stockcode, customerid, invoicedate"
_AMOUNT = "(quantity * unitprice::decimal(22, 2))::decimal(22, 2)"

WATERMARK = """(
select watermark_end from load_runs where status = 'SUCCESS' and watermark_end is not null
order by finished_at desc nulls last, watermark_end desc limit 1
)"""

# Dimensions after inserting new members, excluding new surrogate keys because their values are unspecified.
EXTENDED_DATES = f"""
select full_date, date_key as stored_key, {CALENDAR_ATTRIBUTES},
       (isodow(full_date) > 5)::int as is_weekend, strftime(full_date, '%Y-%m') as year_month
from dim_date full join (select distinct invoicedate::date as full_date from cleaned_lines) using (full_date)
"""
EXTENDED_MEMBERS = " union all ".join(
    f"""select '{name}' as dimension, {business_key} as member, {name}_key as stored_key
        from dim_{name} full join (select distinct {business_key} from staged_lines) using ({business_key})"""
    for name, business_key in (
        ("customer", "customerid"),
        ("country", "country"),
        ("invoice", "invoiceno"),
    )
)

FACT_GRAIN_DEDUP = f"""
select {SALE}, quantity, unitprice, country, {_AMOUNT} as line_amount, count(*) over sale as source_lines,
       sum({_AMOUNT}) over sale - {_AMOUNT} as discarded_amount
from staged_lines
window sale as (partition by {SALE})
qualify row_number() over (partition by {SALE} order by quantity desc, unitprice desc, country) = 1
"""

RESOLVE_DIMENSION_KEYS = f"""
select {SALE}, date_key, customer_key, country_key, invoice_key, loaded is not null as already_loaded
from staged_lines
join (select full_date, min(date_key) as date_key from dim_date group by all) on full_date = invoicedate::date
join (select customerid, min(customer_key) as customer_key from dim_customer group by all) using (customerid)
join (select country, min(country_key) as country_key from dim_country group by all) using (country)
join (select invoiceno, min(invoice_key) as invoice_key from dim_invoice group by all) using (invoiceno)
left join (select distinct {SALE}, true as loaded from fact_sales) using ({SALE})
"""

PRODUCT_VERSION_AT_SALE = f"""
select invoiceno, l.stockcode, customerid, invoicedate, count(product_key) as covering_versions,
       arg_max(product_key, (effective_from, product_key)) as product_key,
       arg_max(description, (effective_from, product_key)) as version_description
from (select {SALE}, row_number() over () as line from staged_lines) l
left join dim_product p on p.stockcode = l.stockcode and {COVERS_SALE}
group by line, invoiceno, l.stockcode, customerid, invoicedate
"""

FACT_PRODUCT_KEY_REFRESH = f"""
select *, old_product_key not in (select product_key from dim_product) as was_orphan
from (select sales_key, f.product_key as old_product_key,
             arg_max(p.product_key, (effective_from, p.product_key)) as new_product_key
      from fact_sales f join dim_product p on p.stockcode = f.stockcode and {COVERS_SALE} group by all)
where old_product_key <> new_product_key
"""

INCREMENTAL_SCOPE = " union all ".join(
    f"""select '{mode}' as load_mode, {WATERMARK} as watermark_start,
               coalesce(max(invoicedate), {WATERMARK}) as watermark_end, count(*) as scope_lines,
               (select count(*) from staged_lines) - count(*) as skipped_lines
        from staged_lines where {predicate}"""
    for mode, predicate in (
        ("full", "true"),
        ("incremental", f"invoicedate > coalesce({WATERMARK}, '-infinity')"),
    )
)

LATE_LINES_MISSED = f"""
select {SALE}, count(*) as line_count, min(arrived_at) as first_arrival,
       (first_arrival::date - invoicedate::date)::int as days_late
from staged_lines anti join fact_sales using ({SALE})
where invoicedate <= {WATERMARK} group by {SALE}
"""

ARRIVAL_DELAY_PROFILE = " union all ".join(
    f"""select {days} as later_than_days, count(*) as line_count,
               count(*) / (select nullif(count(*), 0) from staged_lines) as line_share,
               coalesce(sum({_AMOUNT}), 0) as amount
        from staged_lines where arrived_at::date - invoicedate::date > {days}"""
    for days in (1, 3, 7, 30, 90, 365)
)

STAGING_FACT_RECONCILIATION = f"""
select strftime(invoicedate, '%Y-%m') as year_month,
       case when f.rows is null then 'not_loaded' when s.rows is null then 'not_in_source'
            when list_has_any(s.prices, f.prices) then 'match' else 'differs' end as outcome,
       count(*) as sale_count, coalesce(sum(s.amount), 0) as staged_amount, coalesce(sum(f.amount), 0) as stored_amount
from (select {SALE}, count(*) as rows, list(quantity || ' at ' || unitprice) as prices, sum({_AMOUNT}) as amount
      from staged_lines group by all) s
full join (select {SALE}, count(*) as rows, list(quantity || ' at ' || unitprice) as prices, sum(line_amount) as amount
           from fact_sales group by all) f using ({SALE})
group by all
"""

RUN_WATERMARK_HISTORY = """
select run_id, status, expected_start, watermark_start is not distinct from expected_start as start_ok,
       coalesce(status = 'SUCCESS' and watermark_end < watermark_start, false) as lowered,
       date_diff('microsecond', started_at, finished_at) // 1000000 as duration_seconds
from (select *, (select o.watermark_end from load_runs o
                 where o.status = 'SUCCESS' and o.watermark_end is not null and o.run_id <> r.run_id
                   and o.finished_at <= r.started_at
                 order by o.finished_at desc, o.watermark_end desc limit 1) as expected_start
      from load_runs r)
"""

FACT_INTEGRITY_CHECKS = f"""
select 'null_keys' as check_name, count(*) as violations from fact_sales
where {" or ".join(f"{key} is null" for key in DIMENSION_KEYS.values())}
union all select 'orphan_product', count(*) from fact_sales anti join dim_product using (product_key)
union all select 'wrong_version', count(*)
from fact_sales join dim_product using (product_key) where not ({COVERS_SALE})
"""


def _violation_count_sql(table: str, check_name: str, condition: str) -> str:
    return f"""select '{table}' as table_name, '{check_name}' as check_name, count(*) filter (offends) as violations
               from (select {condition} as offends from {table})"""


def _table_constraints_sql(table: str) -> list[str]:
    columns = STORED_TABLES[table].names
    nullable = ("effective_to", "quantity", "unitprice", "line_amount", "line_count")
    return [
        _violation_count_sql(
            table,
            "primary_key",
            f"{columns[0]} is null or count(*) over (partition by {columns[0]}) > 1",
        ),
        _violation_count_sql(
            table,
            "business_key",
            f"count(*) over (partition by {', '.join(BUSINESS_KEYS[table])}) > 1",
        ),
        _violation_count_sql(
            table,
            "not_null",
            " or ".join(f"{name} is null" for name in columns if name not in nullable),
        ),
    ]


WAREHOUSE_CONSTRAINT_CHECKS = " union all ".join(
    [
        *(check for table in BUSINESS_KEYS for check in _table_constraints_sql(table)),
        _violation_count_sql("dim_product", "period", "effective_to <= effective_from"),
        *(
            _violation_count_sql(
                "fact_sales", key, f"{key} not in (select {key} from {table})"
            )
            for table, key in DIMENSION_KEYS.items()
        ),
    ]
)

WAREHOUSE_TABLE_SIZES = " union all ".join(
    f"select '{table}' as table_name, count(*) as row_count, max({schema.names[0]}) as highest_key from {table}"
    for table, schema in STAR_TABLES.items()
)
