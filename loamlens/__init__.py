"""loamlens: soil-health analytics as Spark DataFrame jobs.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame to
DataFrame steps), ``sources`` (typed reads and writes), ``plans`` (jobs over a
store of tables) and ``streaming`` (Structured Streaming jobs). Run
``python -m loamlens --list`` for the jobs.
"""

__version__ = "0.1.0"
