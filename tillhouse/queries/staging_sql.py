"""DuckDB reference SQL for the staging queries, written for readability rather than scale."""

from tillhouse.functions.sales import NON_COMMERCIAL_WORDS

IS_SPECIAL = f"regexp_matches(upper(description), '{'|'.join(NON_COMMERCIAL_WORDS)}')"

# DuckDB does not widen the product of two low-precision decimals, so upcast the operands first.
AMOUNT = "(quantity::decimal(19, 3) * unitprice::decimal(19, 3))"

CALENDAR_ATTRIBUTES = """
year(full_date)::int as sale_year, quarter(full_date)::int as sale_quarter, month(full_date)::int as sale_month,
monthname(full_date) as month_name, weekofyear(full_date)::int as week_of_year, day(full_date)::int as day_of_month,
dayname(full_date) as day_name
"""

_TYPED = f"""
select invoiceno, stockcode, coalesce(nullif(trim(description, ' '), ''), 'Unknown') as description,
       try_cast(if(abs(quantity % 2) = 0.5, trunc(quantity), round(quantity)) as int) as quantity,
       try_cast(round(unitprice, 2) as decimal(12, 2)) as unitprice, invoicedate,
       coalesce(nullif(trim(customerid, ' '), ''), 'N/A') as customerid,
       coalesce(nullif(trim(country, ' '), ''), 'Unknown') as country, {AMOUNT} as amount
from cleaned_lines
"""

_JUDGED = f"""
select *, case when starts_with(invoiceno, 'C') then 'cancelled' when coalesce(quantity, 0) < 1 then 'quantity'
               when coalesce(unitprice, 0) <= 0 then 'price' when description = '?' or {IS_SPECIAL} then 'description'
               else 'kept' end as outcome
from ({_TYPED})
"""

REFRESH_STAGING = f"""
select * exclude (amount, outcome), try_cast({AMOUNT} as decimal(14, 2)) as line_amount
from ({_JUDGED}) where outcome = 'kept'
"""

STAGING_TYPED_LINES = f"select * exclude (amount) from ({_TYPED})"

STAGING_NULL_AUDIT = f"""
select count(*) as total_rows, sum((quantity is null)::int)::bigint as null_quantity,
       sum((unitprice is null)::int)::bigint as null_unitprice,
       sum((invoicedate is null)::int)::bigint as null_invoicedate
from ({_TYPED})
"""

STAGING_CALENDAR_HOURS = f"""
select *, {CALENDAR_ATTRIBUTES}
from (select distinct invoicedate::date as full_date, hour(invoicedate)::int as sale_hour from cleaned_lines)
"""

STAGING_EXCLUSION_BRIDGE = f"""
select strftime(invoicedate, '%Y-%m') as year_month, outcome, count(*) as line_count, sum(amount) as amount
from ({_JUDGED}) group by all
"""
