"""Schemas for all datasets and the business keys used to join them."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()
SOURCE_DECIMAL = DecimalType(16, 3)
PRICE = DecimalType(12, 2)
STAGED_AMOUNT = DecimalType(14, 2)
# Enough precision for any int quantity times any price, so fact amounts never overflow.
FACT_AMOUNT = DecimalType(22, 2)
MONEY_TOTAL = DecimalType(38, 2)
EXACT_AMOUNT = DecimalType(38, 6)

# Columns required in every source extract.
REQUIRED_COLUMNS = (
    "invoiceno",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "unitprice",
    "customerid",
    "country",
)

# Fact table grain: one row per combination of these columns.
GRAIN = ("invoiceno", "stockcode", "customerid", "invoicedate")
# The grain reordered for grouping and sorting: timestamps compare fastest, and facts are stored in time order.
GRAIN_BY_TIME = ("invoicedate", "invoiceno", "stockcode", "customerid")
# These columns determine a line's surrogate key in every unversioned dimension.
DIMENSION_LOOKUP_COLUMNS = ("invoiceno", "customerid", "country", "full_date")

# Placeholders for a missing customer, description or country, treated as regular dimension members downstream.
NOT_AVAILABLE = "N/A"
UNKNOWN = "Unknown"


def schema_of(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by the named ``columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def _sale_line_schema(quantity_type: DataType, unitprice_type: DataType) -> StructType:
    return schema_of(
        invoiceno=TEXT,
        stockcode=TEXT,
        description=TEXT,
        quantity=quantity_type,
        unitprice=unitprice_type,
        invoicedate=TIMESTAMP,
        customerid=TEXT,
        country=TEXT,
    )


CSV_EXTRACTS = schema_of(file_name=TEXT, content=TEXT)
RAW_LINES = schema_of(run_id=TEXT, **dict.fromkeys(REQUIRED_COLUMNS, TEXT))
COUNTRY_CODES = schema_of(
    alpha2=TEXT,
    alpha3=TEXT,
    numeric_code=TEXT,
    country_name=TEXT,
    official_name=TEXT,
    common_name=TEXT,
)

CLEANED_LINES = _sale_line_schema(SOURCE_DECIMAL, SOURCE_DECIMAL)
QUARANTINED_LINES = schema_of(
    StructField("run_id", TEXT),
    *CLEANED_LINES,
    reasons=TEXT,
    delivered=schema_of(quantity=TEXT, unitprice=TEXT, invoicedate=TEXT),
)
QUALITY_METRICS = schema_of(
    run_id=TEXT,
    rule_name=TEXT,
    failed_rows=LONG,
    total_rows=LONG,
    failure_percentage=DOUBLE,
    threshold_percentage=DOUBLE,
    status=TEXT,
    job_run_id=TEXT,
    executed_at=TIMESTAMP,
)

TYPED_LINES = _sale_line_schema(INT, PRICE)
COMMERCIAL_LINES = schema_of(*TYPED_LINES, line_amount=STAGED_AMOUNT)
STAGED_LINES = schema_of(*TYPED_LINES, arrived_at=TIMESTAMP)

CALENDAR = schema_of(
    sale_year=INT,
    sale_quarter=INT,
    sale_month=INT,
    month_name=TEXT,
    week_of_year=INT,
    day_of_month=INT,
    day_name=TEXT,
)
CALENDAR_HOURS = schema_of(*schema_of(full_date=DateType(), sale_hour=INT), *CALENDAR)

DIM_DATE = schema_of(
    *schema_of(date_key=LONG, full_date=DateType()),
    *CALENDAR,
    is_weekend=INT,
    year_month=TEXT,
)
DIM_CUSTOMER = schema_of(customer_key=LONG, customerid=TEXT)
DIM_COUNTRY = schema_of(country_key=LONG, country=TEXT)
DIM_INVOICE = schema_of(invoice_key=LONG, invoiceno=TEXT)

PRODUCT_EVENTS = schema_of(stockcode=TEXT, invoicedate=TIMESTAMP, description=TEXT)
PRODUCT_VERSIONS = schema_of(
    stockcode=TEXT,
    description=TEXT,
    effective_from=TIMESTAMP,
    effective_to=TIMESTAMP,
    is_current=BOOLEAN,
)
DIM_PRODUCT = schema_of(StructField("product_key", LONG), *PRODUCT_VERSIONS)

FACT_SALES = schema_of(
    sales_key=LONG,
    date_key=LONG,
    customer_key=LONG,
    product_key=LONG,
    country_key=LONG,
    invoice_key=LONG,
    invoiceno=TEXT,
    stockcode=TEXT,
    customerid=TEXT,
    invoicedate=TIMESTAMP,
    quantity=INT,
    unitprice=PRICE,
    line_amount=FACT_AMOUNT,
    line_count=INT,
)

LOAD_RUNS = schema_of(
    run_id=TEXT,
    load_mode=TEXT,
    status=TEXT,
    watermark_start=TIMESTAMP,
    watermark_end=TIMESTAMP,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    error_message=TEXT,
)

SALES_REPORT = schema_of(
    section=TEXT,
    place=INT,
    stockcode=TEXT,
    label=TEXT,
    figure=MONEY_TOTAL,
    run_id=TEXT,
    created_at=TIMESTAMP,
)

# The first column of each star schema table is its surrogate key.
STAR_TABLES = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_country": DIM_COUNTRY,
    "dim_invoice": DIM_INVOICE,
    "fact_sales": FACT_SALES,
}
BUSINESS_KEYS = {
    "dim_date": ("full_date",),
    "dim_customer": ("customerid",),
    "dim_product": ("stockcode", "effective_from"),
    "dim_country": ("country",),
    "dim_invoice": ("invoiceno",),
    "fact_sales": GRAIN,
}
DIMENSION_KEYS = {
    name: schema.names[0]
    for name, schema in STAR_TABLES.items()
    if name != "fact_sales"
}
# Dimensions with only a surrogate key and one column from the sale line.
MEMBER_DIMENSIONS = ("dim_customer", "dim_country", "dim_invoice")
# Dimensions that do not track history. The second column of each is its business key.
UNVERSIONED_DIMENSIONS = ("dim_date", *MEMBER_DIMENSIONS)

# Tables that a data directory may contain. The stored ``dim_date`` has no calendar attributes, and the stored
# ``fact_sales`` uses the lower staging precision for amounts.
STORED_TABLES = {
    "csv_extracts": CSV_EXTRACTS,
    "workbook_extracts": schema_of(file_name=TEXT, content=BinaryType()),
    "raw_lines": RAW_LINES,
    "country_codes": COUNTRY_CODES,
    "cleaned_lines": CLEANED_LINES,
    "staged_lines": STAGED_LINES,
    "load_runs": LOAD_RUNS,
    **STAR_TABLES,
    "dim_date": DIM_DATE[:2],
    "fact_sales": schema_of(
        *FACT_SALES[:-2], line_amount=STAGED_AMOUNT, line_count=INT
    ),
}
