from xml.etree import ElementTree

from spend_outlook.jobs.reports import (
    BOTTOM,
    LEFT,
    RIGHT,
    TOP,
    chart_images,
    chart_series,
)
from tests.samples import write_company


def parts(svg, tag):
    return list(
        ElementTree.fromstring(svg).iter(f"{{http://www.w3.org/2000/svg}}{tag}")
    )


def test_chart_positions_markers_shading_and_divider(spark, tmp_path):
    amounts = [0, 2500, None, 1250, 1000]
    rows = [
        ("aws", 10, f"20240{month}", spend, month > 2)
        for month, spend in enumerate(amounts, 1)
    ]
    units = [(10, "R&D <\x01> 100%", False, False)]
    (chart,) = chart_images(
        spark,
        write_company(tmp_path, published_forecast=rows * 2, business_units=units),
    ).collect()
    markers = [
        (m.get("class"), float(m.get("cx")), float(m.get("cy")), m[0].text)
        for m in parts(chart.svg, "circle")
    ]
    assert markers == [
        ("actual", LEFT, BOTTOM, "Jan 2024: $0"),
        ("actual", 327.5, TOP, "Feb 2024: $2,500"),
        ("forecast", 722.5, (TOP + BOTTOM) / 2, "Apr 2024: $1,250"),
        ("forecast", RIGHT, 238, "May 2024: $1,000"),
    ]
    paths = {path.get("class"): path.get("d") for path in parts(chart.svg, "path")}
    assert paths["divider"] == f"M327.5 {TOP}V{BOTTOM}"
    assert paths["shade"] == f"M525.0 {TOP}V{BOTTOM}H{RIGHT}.0V{TOP}"
    assert parts(chart.svg, "text")[0].text == "R&D < > 100%  (BU ID: 10)"


def test_each_unit_has_chart_with_all_points_within_plot_bounds(spark, awkward_tables):
    expected = {}
    for row in chart_series(spark, awkward_tables).collect():
        points = expected.setdefault(row.fo_business_unit_id, set())
        if row.spend_label:
            points.add(("forecast" if row.forecast_flag else "actual", row.month_label))
    charts = chart_images(spark, awkward_tables).collect()
    assert sorted(chart.fo_business_unit_id for chart in charts) == sorted(expected)
    for chart in charts:
        markers = parts(chart.svg, "circle")
        assert {(m.get("class"), m[0].text.split(":")[0]) for m in markers} == expected[
            chart.fo_business_unit_id
        ]
        assert all(
            LEFT <= float(m.get("cx")) <= RIGHT and TOP <= float(m.get("cy")) <= BOTTOM
            for m in markers
        )
