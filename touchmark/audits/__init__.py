"""Data quality audits for the logs: integrity violations, late-arriving and duplicate rows, and fraud signals."""
