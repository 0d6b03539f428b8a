"""Table schemas, schema validation and type coercion.

``csp`` is the cloud service provider and ``bu`` the business unit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spend_outlook.columns import finite_or_null, format_month, parse_cost
from spend_outlook.errors import SchemaError

# Each distinct provider spelling adds a table partition and a log line. Exceeding this limit indicates corrupt input.
MAX_PROVIDERS = 1_000

_ID = LongType()
_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CHARGES_SCHEMA = _schema(
    charge_id=_ID,
    csp=_TEXT,
    business_unit_id=_ID,
    month=_TEXT,
    cost=DecimalType(18, 6),
    loaded_at=_TIME,
)
# The columns that describe spend. The other two are ingestion metadata.
COST_COLUMNS = ["csp", "business_unit_id", "month", "cost"]
# Deduplication key: rows that match on these columns are deliveries of the same charge.
CHARGE_KEY_COLUMNS = ["charge_id", "csp", "business_unit_id", "month", "cost"]

UNITS_SCHEMA = _schema(
    fo_business_unit_id=_ID,
    business_unit_name=_TEXT,
    is_all_bu=_FLAG,
    is_unallocated_bu=_FLAG,
)
HIERARCHY_SCHEMA = _schema(root_bu_id=_ID, bu_id=_ID)
PUBLISHED_SCHEMA = _schema(
    csp=_TEXT,
    fo_business_unit_id=_ID,
    year_month=_TEXT,
    spend=DoubleType(),
    forecast_flag=_FLAG,
)
STAGED_CHARGES_SCHEMA = _schema(
    line_id=_ID,
    charge_id=_ID,
    csp=_TEXT,
    business_unit_id=_ID,
    month=IntegerType(),
    cost=_TEXT,
)

_RUN_STATE_FIELDS = {
    "client_id": _ID,
    "client_name": _TEXT,
    "task_name": _TEXT,
    "environment": _TEXT,
    "run_date": DateType(),
    "status": _TEXT,
    "error_message": _TEXT,
}
TASK_LOG_SCHEMA = _schema(**_RUN_STATE_FIELDS, updated_at=_TIME)
TASK_REPORTS_SCHEMA = _schema(report_id=_ID, **_RUN_STATE_FIELDS, reported_at=_TIME)

CUSTOMER_OUTCOMES_SCHEMA = _schema(
    customer_name=_TEXT,
    csp=_TEXT,
    open_month=_TEXT,
    status=_TEXT,
    error_message=_TEXT,
    finished_at=_TIME,
)

TABLE_SCHEMAS = {
    "chargeback": CHARGES_SCHEMA,
    "business_units": UNITS_SCHEMA,
    "bu_hierarchy": HIERARCHY_SCHEMA,
    "published_forecast": PUBLISHED_SCHEMA,
    "staged_charges": STAGED_CHARGES_SCHEMA,
    "task_log": TASK_LOG_SCHEMA,
    "task_reports": TASK_REPORTS_SCHEMA,
}


def conform_to_schema(
    df: DataFrame, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select all schema columns, or just ``columns``, with their declared names and types. Raise if any is missing."""
    target_fields = [
        field
        for field in TABLE_SCHEMAS[table]
        if columns is None or field.name in columns
    ]
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    missing_cols = [
        field.name for field in target_fields if field.name not in source_types
    ]
    if missing_cols:
        raise SchemaError(f"Table {table} lacks the columns {', '.join(missing_cols)}")
    return df.select(
        *(
            _coerce_column(field, source_types[field.name]).alias(field.name)
            for field in target_fields
        )
    )


def _coerce_column(target_field: StructField, source_type: DataType) -> Column:
    """Cast a source column to its declared type.

    Amounts keep their precision, or become null if invalid. A month may be any whole number, such as 202401.0,
    or a date within that month. Timestamps are normalized to UTC. Any other cast must succeed, or the job fails.
    """
    column = F.col(target_field.name)
    match target_field.dataType, source_type:
        case (DoubleType(), _) | (DecimalType(), DoubleType() | FloatType()):
            return finite_or_null(column.try_cast("double"))
        case DecimalType(), DecimalType():
            return column
        case DecimalType(), IntegralType():
            return column.cast("decimal(25,6)")
        case DecimalType(), StringType():
            return parse_cost(column)
        case StringType(), FractionalType():
            return F.regexp_replace(column.cast("string"), r"\.0+\z", "")
        case StringType(), DateType():
            return format_month(column)
        case TimestampNTZType(), TimestampType():
            return F.timestamp_add(
                "MICROSECOND",
                F.unix_micros(column),
                F.lit("1970-01-01").cast("timestamp_ntz"),
            )
        case _:
            return column.cast(target_field.dataType.simpleString())


def collect_providers(providers_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per ``csp``, sorted by ``csp``. Raise if it exceeds ``MAX_PROVIDERS`` rows."""
    rows = providers_df.orderBy("csp").limit(MAX_PROVIDERS + 1).collect()
    if len(rows) > MAX_PROVIDERS:
        raise SchemaError(
            f"The column csp has over {MAX_PROVIDERS} different values, which can't all be providers"
        )
    return rows
