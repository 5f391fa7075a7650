"""Ingest, publish, validate and analyse taxi trip records on Apache Spark."""

from meterlake.period import ANALYSIS_PERIOD, Period
from meterlake.session import build_session

__all__ = ["ANALYSIS_PERIOD", "Period", "build_session"]
