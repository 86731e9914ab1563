"""Interpretable features from electricity-meter readings, on Spark."""

from loadprint.operators.cleaning import clean_readings
from loadprint.operators.daily import DaySettings, daily_features
from loadprint.operators.profiles import daily_profiles
from loadprint.operators.quality import QualityGate, quality_report
from loadprint.operators.series import series_features
from loadprint.sources.layouts import LAYOUTS, layout_named
from loadprint.sources.scans import read_readings

__all__ = [
    "LAYOUTS",
    "DaySettings",
    "QualityGate",
    "clean_readings",
    "daily_features",
    "daily_profiles",
    "layout_named",
    "quality_report",
    "read_readings",
    "series_features",
]
