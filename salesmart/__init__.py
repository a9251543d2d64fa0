"""salesmart: clean raw shop exports into bronze, silver and gold tables and report profit, on Spark.

Rules (``salesmart.functions``) are ``Column -> Column`` expressions, table operators
(``salesmart.operators``) are ``DataFrame -> DataFrame``, ``salesmart.sources`` reads and writes
files and tables, ``salesmart.plans`` runs the layered refresh and merge jobs, and
``salesmart.streaming`` keeps silver and gold current while order files stream in.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
