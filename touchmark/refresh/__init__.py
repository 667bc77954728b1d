"""Jobs that build reports, store them as typed extracts and publish them as catalog tables."""
