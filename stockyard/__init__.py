"""stockyard: retail catalog and inventory jobs on Spark DataFrames.

Every public function takes and returns ``pyspark.sql.DataFrame`` objects (or
writes them to paths given as arguments).  Nothing reads the clock: times such
as ``as_of`` are explicit arguments, so a rerun on the same inputs produces the
same outputs.
"""

__version__ = "0.1.0"
