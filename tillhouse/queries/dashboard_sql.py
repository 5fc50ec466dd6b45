"""DuckDB SQL equivalents of the report and dashboard queries, written for readability rather than scale."""

from tillhouse.queries.history_sql import CURRENT_DESCRIPTIONS

_REVENUE = "coalesce(sum(line_amount), 0) as revenue"
_UNITS = "coalesce(sum(quantity), 0)::bigint as units"
_ORDERS = "count(distinct invoiceno) as orders"
_ORDER_VALUE = "revenue::double / nullif(orders, 0) as avg_order_value"
_KPIS = (
    f"{_REVENUE}, {_ORDERS}, count(distinct customerid) as customers, {_ORDER_VALUE}"
)

DASHBOARD_KPIS = f"select {_KPIS} from fact_sales"

DASHBOARD_KPI_SLICES = " union all ".join(
    f"""select '{grain}' as grain, {month} as year_month, {country} as country, {_KPIS}
        from fact_sales join dim_date using (date_key) join dim_country using (country_key) group by 1, 2, 3"""
    for grain, month, country in (
        ("month_country", "strftime(full_date, '%Y-%m')", "country"),
        ("month", "strftime(full_date, '%Y-%m')", "'all'"),
        ("country", "'all'", "country"),
        ("total", "'all'", "'all'"),
    )
)

DASHBOARD_PRODUCT_SALES = f"""
select c.stockcode, c.description, {_REVENUE}, {_UNITS}, {_ORDERS}, count(distinct product_key) as versions_sold
from fact_sales join dim_product p using (product_key) join ({CURRENT_DESCRIPTIONS}) c on c.stockcode = p.stockcode
group by all
"""

DASHBOARD_CUSTOMER_ANALYSIS = f"""
select c.customerid, {_REVENUE}, {_ORDERS}, count(distinct stockcode) as products, {_ORDER_VALUE},
       min(invoicedate) as first_purchase, max(invoicedate) as last_purchase
from fact_sales join dim_customer c using (customer_key) where c.customerid <> 'N/A' group by c.customerid
"""

REVENUE_BY_PRODUCT_VERSION = f"""
select *, revenue::double / nullif(sum(revenue) over (partition by stockcode), 0)::double as revenue_share
from (select product_key, p.stockcode, description, effective_from, count(sales_key) as facts, {_UNITS}, {_REVENUE}
      from dim_product p left join fact_sales using (product_key) group by all)
"""

# The exact counts that ``approx_dashboard_distincts`` approximates.
DISTINCTS_BY_PERIOD = f"""
select period, {_REVENUE}, {_ORDERS}, count(distinct customerid) as customers
from (select *, unnest([strftime(invoicedate, '%Y-%m'), strftime(invoicedate, '%Y'), 'all']) as period from fact_sales)
group by period
"""

SALES_REPORT = f"""
select section, place::int as place, stockcode, label, figure::decimal(38, 2) as figure
from (
    select 'general' as section, place, null as stockcode, label, figure
    from (values (1, 'total_revenue', (select {_REVENUE} from fact_sales)),
                 (2, 'total_orders', (select count(distinct invoiceno) from fact_sales)),
                 (3, 'total_customers', (select count(distinct customerid) from fact_sales)),
                 (4, 'total_products', (select count(distinct stockcode) from dim_product)),
                 (5, 'current_versions', (select count(*) from dim_product where is_current)),
                 (6, 'historical_versions', (select count(*) from dim_product where not is_current)),
                 (7, 'products_with_history', (select count(distinct stockcode) from dim_product where not is_current))
         ) as general (place, label, figure)
    union all
    select 'top_countries', row_number() over (order by revenue desc, country) as place, null, country, revenue
    from (select country, {_REVENUE} from fact_sales join dim_country using (country_key) group by all)
    qualify place <= 5
    union all
    select 'top_products', row_number() over (order by revenue desc, stockcode) as place,
           stockcode, description, revenue
    from ({DASHBOARD_PRODUCT_SALES})
    qualify place <= 5
)
"""
