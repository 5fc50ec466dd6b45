"""DuckDB reference SQL for the outputs of the warehouse jobs, written for readability rather than scale.

A CTE with the same name as a table shadows that table in the queries nested within its scope.
"""

from tillhouse.queries.dashboard_sql import SALES_REPORT
from tillhouse.queries.history_sql import (
    BLOCKING_PRODUCTS,
    COVERS_SALE,
    MERGED_VERSIONS,
    PRODUCT_VERSION_HISTORY,
)
from tillhouse.queries.ingestion_sql import INGEST_EXTRACTS
from tillhouse.queries.staging_sql import REFRESH_STAGING
from tillhouse.queries.star_sql import FACT_GRAIN_DEDUP, SALE, WATERMARK
from tillhouse.schemas import STAR_TABLES, STORED_TABLES

_DETAILS = "country, description, effective_from, quantity, unitprice, line_amount::decimal(22, 2) as line_amount"
_AFTER_WATERMARK = f"invoicedate > coalesce({WATERMARK}, '-infinity')"

# Facts from an initial load, excluding ``sales_key`` because its values are unspecified.
FIRST_LOAD_FACTS = f"""
select {SALE}, invoicedate::date as full_date, {_DETAILS}
from ({FACT_GRAIN_DEDUP}) join ({PRODUCT_VERSION_HISTORY}) using (stockcode) where {COVERS_SALE}
"""

# CTEs over ``versions``: existing facts remapped to product versions, sales not yet loaded, and the validation result.
LOAD_STEPS = f"""
covering as (
    select sales_key, description, effective_from, effective_to
    from fact_sales join versions using (stockcode) where {COVERS_SALE}
), named as (
    select sales_key, description, effective_from, effective_to
    from fact_sales anti join covering using (sales_key) left join versions on stored_key = product_key
), repointed as (
    select * from fact_sales join (from covering union all from named) using (sales_key)
), unloaded as (
    select {SALE}, {_DETAILS}
    from ({FACT_GRAIN_DEDUP}) anti join fact_sales using ({SALE}) join versions using (stockcode) where {COVERS_SALE}
), blockers as materialized ({BLOCKING_PRODUCTS}),
verdict as (
    select (select count(*) from blockers) = 0 and count(*) filter ({COVERS_SALE}) = count(*) as passed from repointed
)
"""
_RELOAD = f"with versions as materialized ({MERGED_VERSIONS}), {LOAD_STEPS}"

WAREHOUSE_INCREMENTAL_LOAD = f"""{_RELOAD}
select {SALE}, sales_key as stored_sales_key, {_DETAILS}
from repointed left join dim_country using (country_key) where (from verdict)
union all by name
select * from unloaded where {_AFTER_WATERMARK} and (from verdict)
union all by name
select {SALE}, sales_key as stored_sales_key, {_DETAILS}
from fact_sales left join dim_country using (country_key)
left join (select * exclude (stockcode) from dim_product) using (product_key)
where not (from verdict)
"""

# Facts inserted by a full reload, excluding ``sales_key``.
FULL_RELOAD_FACTS = f"{_RELOAD} select *, not {_AFTER_WATERMARK} as late from unloaded where (from verdict)"

WAREHOUSE_RESTART_AFTER_FAILURE = f"""{_RELOAD},
scope as (select * from staged_lines where {_AFTER_WATERMARK}),
attempts as (
    select unnest([1, 2, 3, 4]) as attempt, passed, {WATERMARK} as old_watermark,
           coalesce((select max(invoicedate) from scope), {WATERMARK}) as new_watermark
    from verdict
)
select attempt, if(passed and attempt > 2, 'SUCCESS', 'FAILED') as status,
       if(passed and attempt > 3, new_watermark, old_watermark) as watermark_start,
       if(passed and attempt > 2, new_watermark, null) as watermark_end,
       (select count(*) from fact_sales)
           + if(passed and attempt > 1, (select count(*) from unloaded where {_AFTER_WATERMARK}), 0) as facts,
       if(passed and attempt > 1, (select count(*) from versions), (select count(*) from dim_product))
           as product_versions,
       (select count(*) from dim_customer) + if(passed and attempt > 1,
           (select count(distinct customerid) from scope anti join dim_customer using (customerid)), 0) as customers,
       (select count(*) from dim_invoice) + if(passed and attempt > 1,
           (select count(distinct invoiceno) from scope anti join dim_invoice using (invoiceno)), 0) as invoices
from attempts
"""

WAREHOUSE_QUARTERLY_REPLAY = f"""
with lines as (select *, year(arrived_at) || '-Q' || quarter(arrived_at) as arrival from staged_lines),
loads as (
    select arrival as arrival_quarter,
           max(max(invoicedate)) over (order by arrival rows between unbounded preceding and 1 preceding)
               as watermark_start,
           max(max(invoicedate)) over (order by arrival) as watermark_end
    from lines group by arrival
), counted as (
    select loads.*, count(*) filter (invoicedate > coalesce(watermark_start, '-infinity')) as scope_lines,
           count(distinct ({SALE})) filter (invoicedate > coalesce(watermark_start, '-infinity')) as facts_added,
           count(distinct ({SALE})) as seen
    from loads join lines on arrival <= arrival_quarter group by all
)
select * exclude (seen), (sum(facts_added) over (order by arrival_quarter))::bigint as facts_total,
       seen - facts_total as facts_missed
from counted
"""

EXPORT_STAR_CSV = " union all ".join(
    f"""select '{table}' as table_name, '{name}' as column_name, count(*) as row_count,
               count(*) - count({name}) as null_count, count(distinct {name}) as distinct_count
        from {table}""" for table in STAR_TABLES for name in STORED_TABLES[table].names
)

RUN_ALL_STAGES = f"""
with cleaned_lines as materialized ({INGEST_EXTRACTS}),
staged_lines as materialized ({REFRESH_STAGING}),
dim_product as materialized (select row_number() over () as product_key, * from ({PRODUCT_VERSION_HISTORY})),
dim_country as (select distinct country as country_key, country from staged_lines),
fact_sales as materialized (
    select {SALE}, product_key, country as country_key, quantity, line_amount
    from ({FACT_GRAIN_DEDUP}) join dim_product using (stockcode) where {COVERS_SALE}
)
{SALES_REPORT}
"""
