"""voltaic: Spark-native analytics for electric-vehicle fleets and LLM operations.

The library is a set of plain ``DataFrame -> DataFrame`` operators
(``voltaic.operators``), table readers and writers (``voltaic.sources``),
column helpers (``voltaic.functions``), Structured Streaming jobs
(``voltaic.streaming``) and ready-to-run jobs over a folder of tables
(``voltaic.plans``).  Operators never collect table data and never create a
session; Catalyst plans and runs everything.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
