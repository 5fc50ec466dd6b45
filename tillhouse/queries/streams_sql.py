"""DuckDB reference SQL for the final results of streaming jobs that have no equivalent batch query."""

STREAM_DAILY_REVENUE = """
select invoicedate::date as full_date, country, count(*) as line_count, sum(quantity)::bigint as units,
       sum(quantity * unitprice::decimal(22, 2)) as revenue
from (select distinct * exclude (arrived_at) from staged_lines) group by all
"""
