"""DuckDB SQL equivalents of the product history queries, written for readability rather than scale."""

_DESCRIBED = """
select stockcode, invoicedate, coalesce(nullif(trim(description, ' '), ''), 'Unknown') as description from staged_lines
"""

_WITH_NEXT = """
select *, lead(effective_from) over (partition by stockcode order by effective_from, product_key) as next_from
from dim_product
"""

COVERS_SALE = (
    "invoicedate >= effective_from and invoicedate < coalesce(effective_to, 'infinity')"
)

CURRENT_DESCRIPTIONS = """
select stockcode, arg_max(description, (effective_from, product_key)) as description
from dim_product where is_current group by stockcode
"""

NUMBERED_VERSIONS = """
select product_key, stockcode, effective_from, description, effective_to, is_current,
       (row_number() over (partition by stockcode order by effective_from, product_key))::int as version_no
from dim_product
"""

PRODUCT_VERSION_HISTORY = f"""
select stockcode, invoicedate as effective_from, description,
       lead(invoicedate) over (partition by stockcode order by invoicedate) as effective_to,
       effective_to is null as is_current
from (select * from (select stockcode, invoicedate, min(description) as description from ({_DESCRIBED}) group by all)
      qualify description is distinct from lag(description) over (partition by stockcode order by invoicedate))
"""

# The merge result without ``product_key``, because the values of new surrogate keys are unspecified.
MERGED_VERSIONS = f"""
select stockcode, effective_from, coalesce(d.description, s.description) as description,
       if(d.is_current is null, s.effective_to, d.effective_to) as effective_to,
       coalesce(d.is_current, s.is_current) as is_current,
       case when s.product_key is null then 'inserted' when d.is_current is null then 'untouched'
            when d.description = s.description and d.is_current = s.is_current
                 and d.effective_to is not distinct from s.effective_to then 'unchanged'
            else 'updated' end as action,
       s.product_key as stored_key
from dim_product s full join ({PRODUCT_VERSION_HISTORY}) d using (stockcode, effective_from)
"""

# Requires a ``versions`` table with the same columns as the merge result.
BLOCKING_PRODUCTS = """
with merged as materialized (select *, row_number() over () as id from versions)
select stockcode, count(*) filter (is_current) as current_versions,
       count(*) filter (action = 'untouched') as leftover_versions,
       sum((select count(*) from merged b
            where b.stockcode = a.stockcode and a.id < b.id and a.effective_from < coalesce(b.effective_to, 'infinity')
              and b.effective_from < coalesce(a.effective_to, 'infinity')))::bigint as overlapping_pairs,
       count(*) filter (effective_to <= effective_from) as invalid_periods
from merged a group by stockcode
having current_versions <> 1 or overlapping_pairs > 0 or invalid_periods > 0
"""

DESCRIPTION_CONFLICTS = f"""
select stockcode, invoicedate, kept_description, count(distinct description) as descriptions, count(*) as line_count,
       count(*) filter (description <> kept_description) as overruled_lines
from (select *, min(description) over (partition by stockcode, invoicedate) as kept_description from ({_DESCRIBED}))
group by all having descriptions > 1
"""

PRODUCT_CATALOG_AS_OF = f"""
select stockcode, product_key, v.description, effective_from, c.description as current_description,
       v.description <> c.description as renamed
from (select *, timestamp '2023-01-01 11:05:00' as invoicedate from dim_product) v
left join ({CURRENT_DESCRIPTIONS}) c using (stockcode)
where {COVERS_SALE}
qualify row_number() over (partition by stockcode order by effective_from desc, product_key desc) = 1
"""

MOST_VERSIONED_PRODUCT_HISTORY = f"""
select * from ({NUMBERED_VERSIONS})
where stockcode = (select stockcode from dim_product group by all having count(*) > 1
                   order by count(*) desc, stockcode limit 1)
"""

OVERLAPPING_PRODUCT_VERSIONS = """
select a.product_key as first_key, b.product_key as second_key, a.stockcode,
       greatest(a.effective_from, b.effective_from) as overlap_from, least(a.effective_to, b.effective_to) as overlap_to
from dim_product a join dim_product b on a.stockcode = b.stockcode and a.product_key < b.product_key
where a.effective_from < coalesce(b.effective_to, 'infinity')
  and b.effective_from < coalesce(a.effective_to, 'infinity')
"""

VERSION_BOUNDARY_BREAKS = f"""
select product_key, stockcode, effective_from, effective_to, next_from,
       case when effective_to < next_from then 'gap' when effective_to > next_from then 'overlap'
            when effective_to is null then 'unclosed' else 'closed_last' end as problem
from ({_WITH_NEXT}) where effective_to is distinct from next_from
"""

_CURRENT_COUNTS = "select count(*) filter (is_current) as currents from dim_product group by stockcode"

PRODUCT_DIMENSION_CHECKS = f"""
select 'many_current' as check_name, count(*) as violations from ({_CURRENT_COUNTS}) where currents > 1
union all select 'not_one_current', count(*) from ({_CURRENT_COUNTS}) where currents <> 1
union all select 'invalid_period', count(*) from dim_product where effective_to <= effective_from
union all select 'overlap', count(*) from ({OVERLAPPING_PRODUCT_VERSIONS})
"""

AUDIT_PRODUCT_HISTORY = f"""
select *, if(invalid_current + invalid_periods + invalid_boundaries + duplicate_versions + null_values = 0,
             'PASSED', 'FAILED') as status
from (select count(distinct stockcode) as products, count(*) as versions,
             count(*) filter (not is_current) as historical_versions,
             count(distinct stockcode) filter (not is_current) as products_with_history,
             (select count(*) from ({_CURRENT_COUNTS}) where currents <> 1) as invalid_current,
             count(*) filter (effective_to <= effective_from) as invalid_periods,
             (select count(*) from ({VERSION_BOUNDARY_BREAKS})) as invalid_boundaries,
             (select count(*) from (select 1 from dim_product group by stockcode, effective_from having count(*) > 1))
                 as duplicate_versions,
             count(*) filter (stockcode is null or effective_from is null or is_current is null) as null_values
      from dim_product)
"""

# Omits ``likely_typo``, because DuckDB would compute it from bytes rather than characters.
REVERTED_VERSIONS = """
select product_key, stockcode, effective_from, effective_to, description,
       lag(description) over timeline as usual_description
from dim_product
window timeline as (partition by stockcode order by effective_from, product_key)
qualify usual_description = lead(description) over timeline and usual_description <> description
"""
