"""Tables updated incrementally by Structured Streaming as log files arrive.

Conversions can arrive weeks late and device clocks are often wrong, so any watermark would drop rows, and
without one the state store would grow without bound. These streams therefore keep no state on the executors. Each
micro-batch is merged into time-partitioned tables, updating only the partitions that its rows belong to.
"""
