"""Registry of dashboard reports, keyed by published table name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.reports.alerts import critical_alerts
from erario.reports.ministries import budget_execution, carry_over_risk, payment_ranking


@dataclass(frozen=True)
class ReportDefinition:
    """Definition of a report built from the silver table.

    ``control_column`` is summed as a control total for comparing builds. ``sorted_by`` is the display sort
    column, in descending order.
    """

    build: Callable[[DataFrame], DataFrame]
    control_column: str
    sorted_by: str

    def in_reading_order(self, df: DataFrame) -> DataFrame:
        return df.orderBy(F.desc_nulls_first(self.sorted_by))


REPORTS = {
    "report_ranking": ReportDefinition(
        payment_ranking, "total_pago", sorted_by="total_pago"
    ),
    "report_restos": ReportDefinition(
        carry_over_risk, "total_restos_acumulados", sorted_by="total_restos_acumulados"
    ),
    "report_execucao": ReportDefinition(
        budget_execution, "media_pago_mensal", sorted_by="taxa_execucao_media"
    ),
    "report_alertas": ReportDefinition(
        critical_alerts, "restos_mes", sorted_by="percentual_restos"
    ),
}
