"""End-to-end plans: the airfield report and the country query."""

from airfield_analytics.plans.country_query import country_query
from airfield_analytics.plans.report import report, report_sections

__all__ = ["country_query", "report", "report_sections"]
