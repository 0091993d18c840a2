"""Taxi trip reports on Apache Spark, for files, tables and streams."""

from curbline.jobs.ingest import ingest
from curbline.jobs.text_reports import run_report, run_reports
from curbline.operators.decode import Leniency, MalformedLineError
from curbline.operators.rules import AIRPORT, LONG, ReportRule
from curbline.operators.windows import WindowReport

__all__ = [
    "AIRPORT",
    "LONG",
    "Leniency",
    "MalformedLineError",
    "ReportRule",
    "WindowReport",
    "ingest",
    "run_report",
    "run_reports",
]
