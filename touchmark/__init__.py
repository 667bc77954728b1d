"""Mobile-app marketing attribution analytics on Spark."""

from touchmark.params import DateWindow, ReportParams

__all__ = ["DateWindow", "ReportParams"]
