"""Tables maintained by streaming queries. Each exposes `start`, which returns the running query, and `read`.

Offline plays arrive weeks late and some device clocks are years ahead, so these jobs do not use watermarks: one future
timestamp would advance the watermark and make Spark drop all other plays as late data. Results are independent of
batching, arrival order and restarts.
"""
