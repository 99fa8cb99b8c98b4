"""Star schema ETL and analytics for a music app's activity log and song catalogue."""

__version__ = "0.1.0"
