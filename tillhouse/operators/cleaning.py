"""Parse and normalize raw lines, and separate unparseable ones for quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_identifier, parse_number, parse_time
from tillhouse.functions.text import fold_case, squeeze, strip, title_case
from tillhouse.operators.columns import reorder_columns
from tillhouse.operators.frames import (
    column,
    reset_partitioning,
    with_columns_evaluated_once,
)
from tillhouse.schemas import (
    CLEANED_LINES,
    COUNTRY_CODES,
    NOT_AVAILABLE,
    QUARANTINED_LINES,
    REQUIRED_COLUMNS,
    TEXT,
)

# Country values that do not identify a country. Lines with these values are dropped.
DROPPED_REGIONS = ("unspecified", "european community", "channel islands")

# Lines missing any of these fields are unusable and are quarantined.
MEASURED_FIELDS = ("quantity", "unitprice", "invoicedate")


def _normalize_text_field(name: str) -> Column:
    return F.coalesce(squeeze(F.col(name)), F.lit(NOT_AVAILABLE))


def _canonicalize_country(name: Column) -> Column:
    return F.struct(
        title_case(name).alias("country"),
        fold_case(name).isin(*DROPPED_REGIONS).alias("dropped"),
    )


def trim_extra_text(raw: DataFrame) -> DataFrame:
    """Trim extra string columns. Required columns are trimmed by their own cleaning steps."""
    known_cols = ("run_id", *REQUIRED_COLUMNS)
    extra_cols = [
        field.name
        for field in raw.schema
        if field.dataType == TEXT and field.name not in known_cols
    ]
    return raw.withColumns({name: strip(column(name)) for name in extra_cols})


def normalize_text(raw: DataFrame) -> DataFrame:
    """Normalize whitespace and fill nulls in the four text fields, then title-case descriptions."""
    fields = {
        name: _normalize_text_field(name)
        for name in ("invoiceno", "stockcode", "description", "country")
    }
    return raw.withColumns(fields).withColumn(
        "description", title_case(F.col("description"))
    )


def parse_measures(raw: DataFrame) -> DataFrame:
    """Type quantity, unit price and sale time; unreadable values become null."""
    parsers = {
        "quantity": parse_number,
        "unitprice": parse_number,
        "invoicedate": parse_time,
    }
    return with_columns_evaluated_once(
        raw, {name: parse(F.col(name)) for name, parse in parsers.items()}
    )


def _normalize_customer_id() -> Column:
    return F.coalesce(parse_identifier(F.col("customerid")), F.lit(NOT_AVAILABLE))


def coerce_types(raw: DataFrame) -> DataFrame:
    """Parse the measures and normalize customer IDs to integer strings or ``N/A``."""
    return parse_measures(raw).withColumn("customerid", _normalize_customer_id())


def _country_lookup(country_codes: DataFrame) -> DataFrame:
    """Map each case-folded code or name to its canonical country (``_listed``), breaking ties by smallest alpha2."""
    aliases = country_codes.select(
        F.explode(F.array(*map(fold_case, COUNTRY_CODES.names))).alias("_alias"),
        "alpha2",
        "country_name",
    )
    lookup = aliases.groupBy("_alias").agg(
        _canonicalize_country(F.min_by("country_name", "alpha2")).alias("_listed")
    )
    return reset_partitioning(lookup, ["_alias"])


def canonicalize_country(
    lines: DataFrame, country_codes: DataFrame | None
) -> DataFrame:
    """Map known ``country`` aliases to their canonical names and title-case all values.

    Adds ``_matched`` and ``_dropped`` flags. If ``country_codes`` is None, values are only title-cased.
    """
    canonical = _canonicalize_country(F.col("country"))
    matched = F.lit(False)
    if country_codes is not None:
        lines = lines.join(
            _country_lookup(country_codes),
            fold_case("country") == F.col("_alias"),
            "left",
        )
        canonical = F.coalesce("_listed", canonical)
        matched = F.isnotnull("_listed")
    return lines.withColumns(
        {
            "country": canonical["country"],
            "_matched": matched,
            "_dropped": canonical["dropped"],
        }
    ).drop("_alias", "_listed")


def summarize_country_mappings(raw: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Return each country spelling in the source with its mapping result and line count."""
    raw_counts = raw.groupBy("country").count()
    spellings = raw_counts.groupBy(
        _normalize_text_field("country").alias("spelling")
    ).agg(F.sum("count").alias("line_count"))
    mapped = canonicalize_country(
        spellings.withColumn("country", F.col("spelling")), country_codes
    )
    return mapped.selectExpr(
        "spelling",
        "_matched as matched",
        "_dropped as dropped",
        "if(_dropped, null, country) as country",
        "line_count",
    )


def is_parseable() -> Column:
    """Return a predicate matching parsed lines whose ``MEASURED_FIELDS`` are all non-null."""
    return F.expr(" and ".join(f"{name} is not null" for name in MEASURED_FIELDS))


def clean_fields(
    raw: DataFrame, country_codes: DataFrame | None, *extra_cols: Column
) -> DataFrame:
    """Clean every raw line without filtering any out.

    ``_dropped`` flags lines from dropped regions, and ``_delivered`` preserves the raw measures of unparseable
    lines. ``extra_cols`` are evaluated after the measures are parsed and before any other cleaning.
    """
    # Parse first so that a filter on the parsed values skips text normalization for the excluded lines.
    parsed = parse_measures(
        raw.withColumn("_delivered", F.struct(*MEASURED_FIELDS))
    ).select("*", *extra_cols)
    raw_measures = F.when(~is_parseable(), F.col("_delivered"))
    filled = parsed.withColumns(
        {"customerid": _normalize_customer_id(), "_delivered": raw_measures}
    )
    return canonicalize_country(
        normalize_text(trim_extra_text(filled)), country_codes
    ).drop("_matched")


def filter_valid_lines(cleaned: DataFrame) -> DataFrame:
    """Filter ``clean_fields`` output to parseable lines outside dropped regions. Duplicates are kept."""
    valid = cleaned.filter(is_parseable() & ~F.col("_dropped"))
    return reorder_columns(valid.drop("_dropped", "_delivered"), CLEANED_LINES.names)


def get_quarantined_lines(cleaned: DataFrame) -> DataFrame:
    """Filter ``clean_fields`` output to unparseable lines outside dropped regions. Duplicates are kept.

    ``reasons`` lists the unparseable fields, and ``delivered`` preserves the raw text so a line can be repaired.
    """
    reasons = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in MEASURED_FIELDS)
    )
    quarantined = cleaned.filter(~is_parseable() & ~F.col("_dropped")).withColumns(
        {"reasons": reasons, "delivered": F.col("_delivered")}
    )
    return reorder_columns(
        quarantined.drop("_dropped", "_delivered"), QUARANTINED_LINES.names
    )


def summarize_unparseable_values(quarantined: DataFrame) -> DataFrame:
    """Count quarantined lines and distinct extracts by ``field`` and unparseable raw value (``delivered``)."""
    stack_args = ", ".join(
        f"'{name}', {name} is null, delivered.{name}" for name in MEASURED_FIELDS
    )
    return (
        quarantined.selectExpr(
            "run_id",
            f"stack({len(MEASURED_FIELDS)}, {stack_args}) as (field, _unreadable, _text)",
        )
        .filter("_unreadable")
        .groupBy("field", F.col("_text").alias("delivered"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("run_id").alias("extracts"),
        )
    )


def find_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Find exact duplicates on the required columns, with their ``copies`` and ``extracts`` counts."""
    per_extract = raw.groupBy(*REQUIRED_COLUMNS, "run_id").count()
    return (
        per_extract.groupBy(*REQUIRED_COLUMNS)
        .agg(F.sum("count").alias("copies"), F.count("run_id").alias("extracts"))
        .filter("copies > 1")
    )
