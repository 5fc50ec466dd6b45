"""DuckDB SQL equivalents of the exploration queries, written for readability rather than scale."""

from tillhouse.functions.sales import NON_COMMERCIAL_WORDS
from tillhouse.queries.staging_sql import AMOUNT, IS_SPECIAL

LINE_AMOUNTS = f"select *, {AMOUNT} as amount, strftime(invoicedate, '%Y-%m') as year_month from cleaned_lines"

_ORDERS = "count(distinct invoiceno) as total_orders"


def _top_ten_sql(keys: str, measure: str, where: str = "true") -> str:
    return f"""
    select (row_number() over (order by sum(amount) desc, {keys}))::int as place, {keys},
           sum(amount) as total_sales, {measure}
    from ({LINE_AMOUNTS}) where {where} group by {keys} qualify place <= 10
    """


CLEANED_DATA_SUMMARY = """
select count(*) as row_count,
       count(*) filter (quantity < 0) as negative_quantity, count(*) filter (quantity = 0) as zero_quantity,
       count(*) filter (unitprice < 0) as negative_unitprice, count(*) filter (unitprice = 0) as zero_unitprice,
       count(distinct country) as countries, min(invoicedate) as first_sale, max(invoicedate) as last_sale
from cleaned_lines
"""

SPECIAL_RECORDS = f"""
select *, [word for word in {list(NON_COMMERCIAL_WORDS)} if contains(upper(description), word)][1] as keyword
from cleaned_lines where {IS_SPECIAL}
"""

CLEANED_KPI_SUMMARY = f"""
select round(coalesce(sum(amount), 0), 2) as total_revenue, count(distinct invoiceno) as invoices,
       count(distinct stockcode) as products, count(distinct customerid) as customers,
       count(distinct country) as countries
from ({LINE_AMOUNTS})
"""

MONTHLY_SALES_TREND = f"select year_month, sum(amount) as total_sales, {_ORDERS} from ({LINE_AMOUNTS}) group by all"
TOP_COUNTRIES_BY_SALES = _top_ten_sql("country", _ORDERS)
TOP_PRODUCTS_BY_SALES = _top_ten_sql(
    "stockcode, description", "sum(quantity)::decimal(26, 3) as total_quantity"
)
TOP_CUSTOMERS_BY_SALES = _top_ten_sql("customerid", _ORDERS, "customerid <> 'N/A'")

EXPLORE_CLEANED_SALES = f"""
select count(*) as line_count, round(coalesce(sum(amount), 0), 2) as total_sales,
       (select country from ({TOP_COUNTRIES_BY_SALES}) where place = 1) as top_country,
       (select customerid from ({TOP_CUSTOMERS_BY_SALES}) where place = 1) as top_customer,
       (select year_month from ({MONTHLY_SALES_TREND}) order by total_sales desc, year_month limit 1) as best_month,
       (select stockcode from ({TOP_PRODUCTS_BY_SALES}) where place = 1) as top_stockcode,
       (select description from ({TOP_PRODUCTS_BY_SALES}) where place = 1) as top_description,
       count(*) filter (quantity <= 0 or unitprice <= 0) as nonpositive_lines,
       count(*) filter ({IS_SPECIAL}) as special_lines
from ({LINE_AMOUNTS})
"""

# Quartiles are scaled by 4 to avoid division and keep the arithmetic exact.
_QUADRUPLED_QUARTILES = f"""
select {", ".join(f"sum(amount * greatest(4 - abs(4 * rank - {k} * last_rank), 0)) as q{k}" for k in (1, 2, 3))}
from (select amount, row_number() over (order by amount) - 1 as rank, count(*) over () - 1 as last_rank
      from ({LINE_AMOUNTS}))
"""

LINE_AMOUNT_DISTRIBUTION = f"""
with quartiles as ({_QUADRUPLED_QUARTILES})
select count(*) as line_count, sum(amount)::double / count(*) as mean_amount, stddev_samp(amount) as std_amount,
       min(amount)::double as min_amount, (select q1::double / 4 from quartiles) as q1,
       (select q2::double / 4 from quartiles) as median_amount, (select q3::double / 4 from quartiles) as q3,
       max(amount)::double as max_amount
from ({LINE_AMOUNTS})
"""

LINE_AMOUNT_OUTLIERS = f"""
with fences as (select 5 * q1 - 3 * q3 as low, 5 * q3 - 3 * q1 as high from ({_QUADRUPLED_QUARTILES}))
select invoiceno, stockcode, customerid, invoicedate, amount,
       if(8 * amount < (select low from fences), 'low', 'high') as side
from ({LINE_AMOUNTS})
where 8 * amount not between (select low from fences) and (select high from fences)
"""

LINE_AMOUNT_HISTOGRAM = f"""
with millionths as (select (amount * 1000000)::hugeint as amount from ({LINE_AMOUNTS})),
bins as (
    select unnest(range(1, 51))::int as bin, min(amount) - if(min(amount) = max(amount), 500000, 0) as low,
           if(min(amount) = max(amount), 1000000, max(amount) - min(amount)) as width
    from millionths having count(*) > 0
)
select bin, (50 * low + (bin - 1) * width) / 50e6 as lower_edge, (50 * low + bin * width) / 50e6 as upper_edge,
       count(amount) as line_count
from bins left join millionths
  on 50 * (amount - low) >= (bin - 1) * width and (50 * (amount - low) < bin * width or bin = 50)
group by all
"""
