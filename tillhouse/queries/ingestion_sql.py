"""DuckDB SQL equivalents of the ingestion queries, written for readability rather than scale."""

_SPACE = r"[\s\v\x{85}\p{Z}]"
_FIELDS = (
    "invoiceno",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "unitprice",
    "customerid",
    "country",
)
_CLEANED_FIELDS = "invoiceno, stockcode, description, quantity, unitprice, invoicedate, customerid, country"
_REGIONS = "('unspecified', 'european community', 'channel islands')"


def trim_sql(text: str) -> str:
    """Return a SQL expression that trims leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _normalize_text_sql(text: str) -> str:
    return f"coalesce(regexp_replace({text}, '{_SPACE}+', ' ', 'g'), 'N/A')"


def _title_case_sql(text: str) -> str:
    tokens = rf"regexp_extract_all({text}, '\p{{L}}+|\P{{L}}+')"
    return f"coalesce(array_to_string([upper(run[1]) || lower(run[2:]) for run in {tokens}], ''), '')"


def _number(text: str, kind: str = "decimal(16, 3)") -> str:
    return rf"if(regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast({text} as {kind}), null)"


# Raw lines with text fields trimmed and quantity, unit price and invoice date parsed.
PARSED_LINES = rf"""
select * replace (
    {_number("quantity")} as quantity,
    {_number("unitprice")} as unitprice,
    case when regexp_full_match(invoicedate, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
         then try_strptime(invoicedate, '%Y-%m-%d %H:%M:%S')
         when regexp_full_match(invoicedate, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
         then coalesce(try_strptime(invoicedate, '%m/%d/%Y %H:%M'), try_strptime(invoicedate, '%d/%m/%Y %H:%M'))
    end as invoicedate)
from (select run_id, {", ".join(f"{trim_sql(field)} as {field}" for field in _FIELDS)} from raw_lines)
"""

_WHOLE_CUSTOMER = _number("customerid", "decimal(38, 18)")
_CUSTOMER = f"""coalesce(if({_WHOLE_CUSTOMER} = floor({_WHOLE_CUSTOMER}),
                            try_cast({_WHOLE_CUSTOMER} as bigint)::varchar, null), 'N/A')"""

_COUNTRY_ALIASES = """
select lower(alias) as alias, arg_min(country_name, alpha2) as listed
from (select *, unnest([alpha2, alpha3, numeric_code, country_name, official_name, common_name]) as alias
      from country_codes)
group by 1
"""

_CLEANED = f"""
select run_id, {_normalize_text_sql("invoiceno")} as invoiceno, {_normalize_text_sql("stockcode")} as stockcode,
       {_title_case_sql(_normalize_text_sql("description"))} as description, quantity, unitprice, invoicedate, {_CUSTOMER} as customerid,
       {_title_case_sql(f"coalesce(listed, {_normalize_text_sql('country')})")} as country,
       lower(coalesce(listed, {_normalize_text_sql("p.country")})) in {_REGIONS} as is_dropped,
       quantity is null or unitprice is null or invoicedate is null as is_unreadable,
       bool_or(invoicedate is null or coalesce(p.invoiceno, '') = '' or coalesce(p.stockcode, '') = '')
           over (partition by run_id) as is_stopped
from ({PARSED_LINES}) p left join ({_COUNTRY_ALIASES}) on alias = lower({_normalize_text_sql("country")})
"""

_CSV_FIELD = '("([^"]|"")*"|[^",]*)'
_CSV_LINES = rf"""
with split as (
    select file_name, [line for line in regexp_split_to_array(content, '\r?\n') if line <> ''] as lines
    from csv_extracts
), numbered as (
    select file_name, unnest(lines) as line, generate_subscripts(lines, 1)::int as line_no from split
), parsed as (
    select file_name, line_no,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            for field in regexp_extract_all(line || ',', '{_CSV_FIELD},', 1)] as fields
    from numbered where regexp_full_match(line, '{_CSV_FIELD}(,{_CSV_FIELD})*')
), headers as (
    select e.file_name,
           coalesce([lower(regexp_replace({trim_sql("field")}, '{_SPACE}+', '_', 'g')) for field in fields], [])
               as names
    from csv_extracts e left join parsed p on p.file_name = e.file_name and line_no = 1
)
"""

EXTRACT_SCHEMA_CHECK = f"""{_CSV_LINES}
select file_name, list_has_all(names, {list(_FIELDS)}) as accepted,
       coalesce(array_to_string([name for name in {sorted(_FIELDS)} if name not in names], ', '), '') as missing,
       coalesce(array_to_string([name for name in list_sort(list_distinct(names)) if name not in {_FIELDS}], ', '), '')
           as unexpected
from headers
"""

LAND_CSV_EXTRACTS = f"""{_CSV_LINES}
select file_name, line_no,
       {", ".join(f"nullif(fields[list_position(names, '{field}')], '') as {field}" for field in _FIELDS)}
from parsed join headers using (file_name)
where line_no > 1 and list_has_all(names, {list(_FIELDS)}) and len(fields) = len(names)
"""

NORMALIZE_TEXT_FIELDS = f"""
select run_id, {_normalize_text_sql("invoiceno")} as invoiceno, {_normalize_text_sql("stockcode")} as stockcode,
       {_title_case_sql(_normalize_text_sql("description"))} as description, {_normalize_text_sql("country")} as country
from ({PARSED_LINES})
"""

CANONICAL_COUNTRIES = f"""
select spelling, listed is not null as matched, lower(coalesce(listed, spelling)) in {_REGIONS} as dropped,
       if(dropped, null, {_title_case_sql("coalesce(listed, spelling)")}) as country, line_count
from (select {_normalize_text_sql("country")} as spelling, count(*) as line_count from ({PARSED_LINES}) group by 1)
left join ({_COUNTRY_ALIASES}) on alias = lower(spelling)
"""

COERCE_FIELD_TYPES = f"""
select r.run_id, r.invoiceno, r.stockcode, quantity, unitprice, invoicedate, {_CUSTOMER} as customerid
from (select run_id, invoiceno, stockcode from raw_lines) r positional join ({PARSED_LINES})
"""

QUARANTINE_BAD_LINES = f"""
select run_id, {_normalize_text_sql("invoiceno")} as invoiceno, {_normalize_text_sql("stockcode")} as stockcode,
       quantity, unitprice, invoicedate,
       concat_ws(',', if(quantity is null, 'quantity', null), if(unitprice is null, 'unitprice', null),
                 if(invoicedate is null, 'invoicedate', null)) as reasons
from ({PARSED_LINES})
where reasons <> '' and lower({_normalize_text_sql("country")}) not in {_REGIONS}
"""

QUARANTINE_CAUSES = f"""
select field, delivered, count(*) as line_count, count(distinct run_id) as extracts
from (select p.run_id, p.country, unnest(['quantity', 'unitprice', 'invoicedate']) as field,
             unnest([r.quantity, r.unitprice, r.invoicedate]) as delivered,
             unnest([p.quantity is null, p.unitprice is null, p.invoicedate is null]) as unreadable
      from raw_lines r positional join ({PARSED_LINES}) p)
where unreadable and lower({_normalize_text_sql("country")}) not in {_REGIONS}
group by all
"""

EXACT_DUPLICATE_LINES = f"""
select {", ".join(_FIELDS)}, count(*) as copies, count(distinct run_id) as extracts
from raw_lines group by all having count(*) > 1
"""

_RULE_RESULTS = f"""
select run_id, unnest([
    {{rule_name: 'quantity_positive', threshold: 0.3,
      broken: quantity is null or (quantity < 1 and not starts_with(coalesce(invoiceno, ''), 'C'))}},
    {{rule_name: 'unitprice_positive', threshold: 0.5, broken: unitprice is null or unitprice <= 0}},
    {{rule_name: 'invoicedate_not_null', threshold: 0, broken: invoicedate is null}},
    {{rule_name: 'invoiceno_not_null', threshold: 0, broken: coalesce(invoiceno, '') = ''}},
    {{rule_name: 'stockcode_not_null', threshold: 0, broken: coalesce(stockcode, '') = ''}},
    {{rule_name: 'country_not_null', threshold: 0, broken: coalesce(country, '') = ''}},
    {{rule_name: 'customerid_not_null', threshold: 30, broken: coalesce(customerid, '') = ''}}
], recursive := true)
from ({PARSED_LINES})
"""

_METRICS = """
count(*) filter (broken) as failed_rows, count(*) as total_rows,
100 * failed_rows / total_rows as failure_percentage, threshold::double as threshold_percentage,
if(100 * failed_rows <= threshold * total_rows, 'PASS', 'FAIL') as status
"""

QUALITY_RULE_METRICS = f"""
select run_id, rule_name, {_METRICS} from ({_RULE_RESULTS}) group by run_id, rule_name, threshold
"""

OVERALL_QUALITY_METRICS = f"""
select * exclude (threshold_percentage)
from (select rule_name, {_METRICS} from ({_RULE_RESULTS}) group by rule_name, threshold)
"""

_IS_CRITICAL = (
    "rule_name in ('invoicedate_not_null', 'invoiceno_not_null', 'stockcode_not_null')"
)

QUALITY_GATE_DECISIONS = f"""
select run_id, bool_or(status = 'FAIL' and {_IS_CRITICAL}) as stopped,
       coalesce(string_agg(rule_name, ',' order by rule_name) filter (status = 'FAIL' and {_IS_CRITICAL}), '')
           as critical,
       coalesce(string_agg(rule_name, ',' order by rule_name) filter (status = 'FAIL' and not {_IS_CRITICAL}), '')
           as warnings
from ({QUALITY_RULE_METRICS}) group by run_id
"""

RUN_QUALITY_TRACE = f"""
select run_id, total_rows, failed_rules, stopped, load_mode, status as load_status, watermark_end
from (select run_id, total_rows, count_if(status = 'FAIL')::int as failed_rules,
             bool_or(status = 'FAIL' and {_IS_CRITICAL}) as stopped
      from ({QUALITY_RULE_METRICS}) group by all)
left join load_runs using (run_id)
"""

INGEST_EXTRACTS = f"""
select distinct {_CLEANED_FIELDS} from ({_CLEANED}) where not (is_stopped or is_dropped or is_unreadable)
"""

UNGATED_CLEANED_LINES = f"select distinct {_CLEANED_FIELDS} from ({_CLEANED}) where not (is_dropped or is_unreadable)"

UNGATED_QUARANTINE = f"select run_id, {_CLEANED_FIELDS} from ({_CLEANED}) where is_unreadable and not is_dropped"

INGESTION_ROW_ACCOUNTING = f"""
select run_id, count(*) as received, count(*) filter (fate = 'stopped') as stopped,
       count(*) filter (fate = 'dropped') as dropped, count(*) filter (fate = 'quarantined') as quarantined,
       count(*) filter (fate = 'duplicate') as duplicates, count(*) filter (fate = 'kept') as kept
from (select run_id,
             case when is_stopped then 'stopped' when is_dropped then 'dropped' when is_unreadable then 'quarantined'
                  when row_number() over (partition by run_id, {_CLEANED_FIELDS}) > 1 then 'duplicate'
                  else 'kept' end as fate
      from ({_CLEANED}))
group by run_id
"""

COLUMN_PROFILE = " union all ".join(
    f"""select '{name}' as column_name, count(*) - count({name}) as missing_values,
               (((20000 * missing_values + count(*)) // nullif(2 * count(*), 0)) * 0.01)::decimal(5, 2)
                   as missing_percentage,
               count(distinct {name}) + least(missing_values, 1) as unique_values, 'string' as data_type
        from raw_lines""" for name in ("run_id", *_FIELDS)
)
