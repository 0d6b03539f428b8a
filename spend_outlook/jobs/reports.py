"""Build reports, chart data and SVG charts from a customer's published forecast.

Customer and provider names are case-insensitive. Each reader raises an error if the customer is unknown or the
provider has no published rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outlook.analysis.published import normalize_published
from spend_outlook.columns import months_apart
from spend_outlook.errors import NoRowsError
from spend_outlook.jobs.tables import PublishedFolder, open_published
from spend_outlook.providers import is_provider
from spend_outlook.ranking import number_rows
from spend_outlook.settings import (
    Catalog,
    Customer,
    Customers,
    Database,
    Source,
    normalize_provider,
)
from spend_outlook.sources import read_table
from spend_outlook.storage import scratch_folder

UNIT_ID_COLUMN = "fo_business_unit_id"

# Date format for English month labels, such as "Feb 2024".
MONTH_LABEL = "MMM yyyy"


def dollar_label(amount: Column) -> Column:
    """Format an amount as whole dollars with thousands separators, rounding half to even: ``$1,234`` or ``$-121``."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def unit_title() -> Column:
    """Build a chart title, such as ``Sales  (BU ID: 42)``. A null or empty unit name falls back to ``BU 42``."""
    name = F.coalesce(
        F.nullif("business_unit_name", F.lit("")),
        F.format_string("BU %d", UNIT_ID_COLUMN),
    )
    return F.format_string("%s  (BU ID: %d)", name, UNIT_ID_COLUMN)


def _read_provider_rows(
    spark: SparkSession, customer: Customer, provider: str
) -> DataFrame:
    """Read one provider's published rows, dropping those with an invalid month."""
    published_df = open_published(spark, customer.published).read_any_case(
        normalize_provider(provider)
    )
    if published_df.isEmpty():
        raise NoRowsError(f"Found no published rows for {provider!r}")
    return normalize_published(published_df)


def read_report(
    spark: SparkSession, customers: Customers, customer: str, provider: str
) -> DataFrame:
    """Return a provider's published rows joined to unit names, with ``row_no`` giving the sort order."""
    published_df = _read_provider_rows(spark, customers[customer], provider)
    units_df = read_table(spark, customers[customer].source, "business_units")

    # Break ties by row position so that even heavily duplicated rows are sorted in parallel, without partition skew.
    columns = [
        UNIT_ID_COLUMN,
        "business_unit_name",
        "year_month",
        "spend",
        "forecast_flag",
        "month",
    ]
    joined_df = published_df.withColumn(
        "position", F.monotonically_increasing_id()
    ).join(units_df, UNIT_ID_COLUMN, "left")
    sort_keys = [
        UNIT_ID_COLUMN,
        "month",
        "forecast_flag",
        F.asc_nulls_last("spend"),
        "position",
    ]
    numbered_df, _ = number_rows(
        joined_df.select(*columns, "position"), sort_keys, "row_no"
    )
    return numbered_df.select("row_no", *columns)


def _chart_layouts(published_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Compute the chart layout for each unit.

    A layout holds the shaded forecast range, the month of the divider between history and forecast, the title, and
    the chart index and count for pagination.
    """
    forecast_month = F.when(F.col("forecast_flag"), F.col("month"))
    last_actual_month = F.max(F.when(~F.col("forecast_flag"), F.col("month")))
    layouts_df = (
        published_df.groupBy(UNIT_ID_COLUMN)
        .agg(
            F.min(forecast_month).alias("shade_from"),
            F.max(forecast_month).alias("shade_to"),
            F.when(F.bool_or("forecast_flag"), last_actual_month).alias("divider"),
        )
        .join(units_df, UNIT_ID_COLUMN, "left")
        .select(
            UNIT_ID_COLUMN,
            "shade_from",
            "shade_to",
            "divider",
            unit_title().alias("title"),
        )
    )
    numbered_df, unit_count = number_rows(layouts_df, [UNIT_ID_COLUMN], "unit_index")
    return numbered_df.withColumn("unit_count", F.lit(unit_count).cast("long"))


def read_chart_table(
    spark: SparkSession, customers: Customers, customer: str, provider: str
) -> DataFrame:
    """Return a provider's published rows as chart data points, each joined to its unit's chart layout."""
    published_df = _read_provider_rows(spark, customers[customer], provider)
    layouts_df = _chart_layouts(
        published_df, read_table(spark, customers[customer].source, "business_units")
    )
    return published_df.join(layouts_df, UNIT_ID_COLUMN).select(
        UNIT_ID_COLUMN,
        "month",
        "forecast_flag",
        F.when(~F.col("forecast_flag"), F.col("spend")).alias("actual_spend"),
        F.when(F.col("forecast_flag"), F.col("spend")).alias("forecast_spend"),
        *layouts_df.drop(UNIT_ID_COLUMN).columns,
        F.date_format("month", MONTH_LABEL).alias("month_label"),
        dollar_label(F.col("spend")).alias("spend_label"),
    )


# Render each unit's chart as SVG text for display in browsers, email or dashboards

# Plot area bounds within the 960 x 400 canvas.
LEFT, RIGHT, TOP, BOTTOM = 130, 920, 70, 350
_MONTH_TICKS = 8
_AMOUNT_TICKS = 5

# Blue and vermilion from the colour-blind-safe Okabe-Ito palette.
_STYLE = (
    "text{font:12px sans-serif;fill:#444} .title{font:bold 16px sans-serif;fill:#111}"
    " .grid{stroke:#e4e4e4} .divider{stroke:#888} .shade{fill:#d55e00;opacity:.07}"
    " .actual{color:#0072b2} .forecast{color:#d55e00} polyline.forecast{stroke-dasharray:6 4}"
    " polyline{fill:none;stroke:currentColor;stroke-width:2}"
    " circle{fill:currentColor;stroke:transparent;stroke-width:12}"
)
_SVG_TEMPLATE = (
    f'<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 960 400"><style>{_STYLE}</style>'
    f'<rect width="960" height="400" fill="#fff"/><text class="title" x="{LEFT}" y="28">%s</text>'
    f'<polyline class="actual" points="{LEFT},50 {LEFT + 26},50"/><text x="{LEFT + 32}" y="54">Actual</text>'
    f'<polyline class="forecast" points="{LEFT + 90},50 {LEFT + 116},50"/><text x="{LEFT + 122}" y="54">Forecast</text>'
    f'<text x="{RIGHT}" y="54" text-anchor="end">Monthly spend, unit %d of %d</text><g>%s</g></svg>'
)
_AMOUNT_TICK_TEMPLATE = (
    f'<g transform="translate(0 %.1f)"><path class="grid" d="M{LEFT} 0H{RIGHT}"/>'
    f'<text x="{LEFT - 10}" y="4" text-anchor="end">%s</text></g>'
)
_MONTH_TICK_TEMPLATE = (
    f'<text x="%.1f" y="{BOTTOM + 22}" text-anchor="middle">%s</text>'
)
_SHADE_TEMPLATE = f'<path class="shade" d="M%.1f {TOP}V{BOTTOM}H%.1fV{TOP}"/>'
_DIVIDER_TEMPLATE = f'<path class="divider" d="M%.1f {TOP}V{BOTTOM}"/>'
_LINE_TEMPLATE = '<polyline class="%s" points="%s"/>'
_MARKER_TEMPLATE = (
    '<circle class="%s" cx="%.1f" cy="%.1f" r="4"><title>%s: %s</title></circle>'
)


def read_charts(
    spark: SparkSession, customers: Customers, customer: str, provider: str
) -> DataFrame:
    """Render one chart (``svg``) per published unit of a provider, in parallel on the executors.

    A chart has at most one actual and one forecast point per calendar month; where loads overlap, the maximum amount
    is plotted. The y-axis includes zero, and its tick step is 1, 2 or 5 times a power of ten.
    """
    published_df = _read_provider_rows(spark, customers[customer], provider)
    layouts_df = _chart_layouts(
        published_df, read_table(spark, customers[customer].source, "business_units")
    )

    point = F.when(F.col("spend").isNotNull(), F.struct("month", "kind", "spend"))
    min_step = F.greatest(
        (F.col("highest") - F.col("lowest")) / _AMOUNT_TICKS, F.lit(1.0)
    )
    magnitude = F.pow(10, F.floor(F.log10(min_step)))
    chart_data_df = (
        published_df.groupBy(
            UNIT_ID_COLUMN,
            "month",
            F.when(F.col("forecast_flag"), "forecast")
            .otherwise("actual")
            .alias("kind"),
        )
        .agg(F.max("spend").alias("spend"))
        .groupBy(UNIT_ID_COLUMN)
        .agg(
            F.sort_array(F.collect_list(point)).alias("points"),
            F.min("month").alias("first_month"),
            months_apart(F.min("month"), F.max("month")).alias("span"),
            F.least(F.min("spend"), F.lit(0.0)).alias("lowest"),
            F.greatest(F.max("spend"), F.lit(1.0)).alias("highest"),
        )
        .withColumn(
            "step",
            magnitude
            * F.filter(
                F.lit([1, 2, 5, 10]), lambda factor: factor * magnitude >= min_step
            )[0],
        )
        .withColumn("lowest_tick", F.floor(F.col("lowest") / F.col("step")))
        .withColumn("highest_tick", F.ceil(F.col("highest") / F.col("step")))
    )

    # Replace control characters, since most are invalid in XML even when escaped.
    title = F.regexp_replace("title", r"\p{Cntrl}", " ")
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        title = F.replace(title, F.lit(character), F.lit(entity))
    svg = F.format_string(
        _SVG_TEMPLATE, title, "unit_index", "unit_count", _render_plot()
    )
    return chart_data_df.join(layouts_df, UNIT_ID_COLUMN).select(
        UNIT_ID_COLUMN, "unit_index", "title", svg.alias("svg")
    )


def _render_plot() -> Column:
    """Render the SVG elements that depend on the axis scales, in back-to-front order."""
    span = F.col("span")
    step = F.col("step")
    min_tick = F.col("lowest_tick")
    max_tick = F.col("highest_tick")

    def x(month: Column) -> Column:
        return LEFT + (RIGHT - LEFT) * months_apart(
            F.col("first_month"), month
        ) / F.greatest(span, F.lit(1))

    def y(amount: Column) -> Column:
        return BOTTOM - (BOTTOM - TOP) * (amount / step - min_tick) / (
            max_tick - min_tick
        )

    def render_amount_tick(tick: Column) -> Column:
        return F.format_string(
            _AMOUNT_TICK_TEMPLATE, y(tick * step), dollar_label(tick * step)
        )

    def render_month_tick(tick: Column) -> Column:
        month = F.add_months("first_month", tick)
        return F.format_string(
            _MONTH_TICK_TEMPLATE, x(month), F.date_format(month, MONTH_LABEL)
        )

    def render_line(kind: str) -> Column:
        line_points = F.filter("points", lambda point: point.kind == kind)
        vertices = F.transform(
            line_points,
            lambda point: F.format_string("%.1f,%.1f", x(point.month), y(point.spend)),
        )
        return F.format_string(_LINE_TEMPLATE, F.lit(kind), F.array_join(vertices, " "))

    def render_marker(point: Column) -> Column:
        labels = F.date_format(point.month, MONTH_LABEL), dollar_label(point.spend)
        return F.format_string(
            _MARKER_TEMPLATE, point.kind, x(point.month), y(point.spend), *labels
        )

    return F.concat_ws(
        "",
        F.when(
            F.col("shade_from").isNotNull(),
            F.format_string(
                _SHADE_TEMPLATE, x(F.col("shade_from")), x(F.col("shade_to"))
            ),
        ),
        F.transform(F.sequence(min_tick, max_tick), render_amount_tick),
        F.transform(
            F.sequence(F.lit(0), span, (span / _MONTH_TICKS).cast("int") + 1),
            render_month_tick,
        ),
        F.when(
            F.col("divider").isNotNull(),
            F.format_string(_DIVIDER_TEMPLATE, x(F.col("divider"))),
        ),
        render_line("actual"),
        render_line("forecast"),
        F.transform("points", render_marker),
    )


# Wrappers that run the readers on any source containing both the published forecast and business unit tables


def _make_temp_customer(
    spark: SparkSession, tables: Source, provider: str
) -> Customers:
    """Wrap the tables in a temporary customer. Materialize a DataFrame's provider rows once, as reports reread them."""
    if isinstance(tables, Mapping):
        location = scratch_folder(spark, "published")
        published_df = read_table(spark, tables, "published_forecast")
        PublishedFolder(spark, location).overwrite(
            published_df.filter(is_provider(provider))
        )
    else:
        location = (
            tables
            if isinstance(tables, Catalog | Database)
            else f"{tables}/published_forecast.parquet"
        )
    return Customers([Customer("trial", tables, location)])


def forecast_report(
    spark: SparkSession, tables: Source, provider: str = "aws"
) -> DataFrame:
    """Return one provider's published history and forecast as a typed, sorted report with unit names."""
    return read_report(
        spark, _make_temp_customer(spark, tables, provider), "trial", provider
    )


def chart_series(
    spark: SparkSession, tables: Source, provider: str = "aws"
) -> DataFrame:
    """Return one provider's chart data: lines, shading, divider, labels and pagination for every published unit."""
    return read_chart_table(
        spark, _make_temp_customer(spark, tables, provider), "trial", provider
    )


def chart_images(
    spark: SparkSession, tables: Source, provider: str = "aws"
) -> DataFrame:
    """Render one SVG chart for every published unit of a provider."""
    return read_charts(
        spark, _make_temp_customer(spark, tables, provider), "trial", provider
    )
