"""Mergeable, bounded-size sketches that approximate results whose exact computation would shuffle all IDs."""
