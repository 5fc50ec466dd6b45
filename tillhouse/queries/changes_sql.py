"""DuckDB SQL equivalents of the change drill queries, written for readability rather than scale."""

from tillhouse.queries.history_sql import (
    COVERS_SALE,
    CURRENT_DESCRIPTIONS,
    NUMBERED_VERSIONS,
    PRODUCT_VERSION_HISTORY,
)
from tillhouse.queries.ingestion_sql import PARSED_LINES, trim_sql
from tillhouse.queries.star_sql import SALE

_IS_DRILL = "starts_with(invoiceno, 'SCD2DEMO')"

LATEST_VALID_LINE_PER_PRODUCT = f"""
select stockcode, c.description, invoicedate, unitprice, customerid, country
from ({PARSED_LINES}) join ({CURRENT_DESCRIPTIONS}) c using (stockcode)
where invoicedate is not null and quantity > 0 and unitprice > 0 and customerid <> '' and country <> ''
qualify row_number() over (partition by stockcode order by invoicedate desc, unitprice desc, customerid, country) = 1
"""

DESCRIPTION_CHANGE_SET = f"""
with offers as (
    select *, row_number() over (order by stockcode <> 'BG1001', stockcode) as place, count(*) over () as offered,
           (select max(invoicedate)::date + 1 from ({PARSED_LINES})) as next_day
    from ({LATEST_VALID_LINE_PER_PRODUCT})
)
select 'SCD2DEMO-' || strftime(next_day, '%Y%m%d') as invoiceno, stockcode,
       {trim_sql("description")} || ' [SCD2 DEMO UPDATE]' as description, 1::decimal(16, 3) as quantity, unitprice,
       next_day + to_hours(9) + to_minutes(place - 1) as invoicedate, customerid, country
from offers
where place <= 2 and offered >= 2 and not exists (from ({PARSED_LINES}) where {_IS_DRILL})
"""

CHANGE_SET_FACTS = f"""
select invoiceno, f.stockcode, invoicedate, f.product_key, description, effective_from, effective_to, is_current,
       p.product_key is null as orphan
from fact_sales f left join dim_product p on p.product_key = f.product_key where {_IS_DRILL}
"""

CHANGE_SET_PRODUCT_HISTORY = f"""
select *, (select count(*) from fact_sales f where {_IS_DRILL} and f.product_key = v.product_key) as drill_facts
from ({NUMBERED_VERSIONS}) v where stockcode in (select stockcode from fact_sales where {_IS_DRILL})
"""

VERIFY_DESCRIPTION_CHANGES = f"""
with drill as (
    select f.stockcode, bool_or(p.product_key is null) as orphaned, bool_or(not ({COVERS_SALE})) as outside,
           min(invoicedate) as first_sale, list(distinct f.product_key) as keys
    from fact_sales f left join dim_product p using (product_key) where {_IS_DRILL} group by all
), histories as (
    select stockcode, count(*) as versions, count(*) filter (is_current) as currents,
           any_value(v) filter (is_current) as now, list(v order by version_no)[-2] as previous
    from ({NUMBERED_VERSIONS}) v group by stockcode
)
select stockcode, coalesce(versions, 0) as versions,
       concat_ws(',', if(orphaned, 'orphan_key', null), if(outside, 'outside_period', null),
           case when coalesce(versions, 0) < 2 then 'too_few_versions' when currents <> 1 then 'current_count'
           else nullif(concat_ws(',',
               if(now.version_no <> versions, 'current_not_latest', null),
               if(now.effective_to is not null, 'current_closed', null),
               if(not ends_with(upper(now.description), ' [SCD2 DEMO UPDATE]'), 'no_suffix', null),
               if(previous.effective_to is distinct from now.effective_from, 'previous_boundary', null),
               if(previous.is_current, 'previous_current', null),
               if(previous.description = now.description, 'unchanged', null),
               if(now.effective_from <> first_sale, 'start_mismatch', null),
               if(keys <> [now.product_key], 'other_key', null)), '') end) as failures,
       failures = '' as passed
from drill left join histories using (stockcode)
"""

DESCRIPTION_CHANGE_DRILL = f"""
with restored as materialized (select * from staged_lines where not {_IS_DRILL}),
loaded as (
    with staged_lines as (from restored)
    select *, dense_rank() over (order by stockcode) as place from ({PRODUCT_VERSION_HISTORY}) qualify place <= 2
), renamed as (
    select *, (select max(invoicedate)::date + 1 from restored) + to_hours(9) + to_minutes(place - 1) as renamed_at
    from loaded
)
select stockcode, effective_from, description, coalesce(effective_to, renamed_at) as effective_to, false as is_current,
       (select count(distinct ({SALE})) from restored r where r.stockcode = v.stockcode and {COVERS_SALE}) as facts,
       true as key_kept
from renamed v
union all
select stockcode, renamed_at, description || ' [Scd2 Demo Update]', null, true, 1, false from renamed where is_current
"""
