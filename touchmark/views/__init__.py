"""Drill-down views that each apply one step of the standard reports to a full log.

Use them to debug an unexpected number in a report by inspecting filtered rows, derived columns, lookup results and
aggregates. They are built from the same functions as the reports.
"""
