"""The pivoted statement shows the area metrics, rounded, under the right columns."""

import decimal

from ledgerlens import config
from ledgerlens.plans.monthly import MonthlyReport
from ledgerlens.plans.reports import general_report
from ledgerlens.sources.tables import Inputs


def _round(value, digits):
    q = decimal.Decimal(1).scaleb(-digits)
    return decimal.Decimal(repr(value)).quantize(q, rounding=decimal.ROUND_HALF_UP)


def test_statement_cells_are_rounded_area_metrics(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    report = MonthlyReport(inputs, [202304])
    metrics = {(r.area_id, r.metric_id): r.value for r in report.area_metrics().collect()}
    layout = {r.report_order: r for r in inputs.report_layout.collect()}
    rows = general_report(report, inputs.report_layout).collect()
    assert len(rows) == len(layout)
    assert [r.report_order for r in rows] == sorted(layout)
    for row in rows:
        line = layout[row.report_order]
        for column, area in config.STATEMENT_COLUMNS.items():
            cell = getattr(row, column)
            if line.is_metric is False:
                assert cell is None
                continue
            digits = 0 if column in config.WHOLE_NUMBER_COLUMNS else 2
            value = metrics.get((area, line.metric_id))
            assert cell == _round(value if value is not None else 0.0, digits), (column, line.metric_id)
