"""Drug-discovery evidence on Spark.

Bioactivity records are consolidated into raw, silver and gold tables and graded by potency;
molecules that recur across a panel of protein targets are found; disease–target
associations are ranked and classified by their genetic, clinical and literature evidence;
and the targets are joined to their known drugs.  Every operator is a DataFrame or Spark SQL
transformation, so the same jobs run on one disease or a whole corpus.
"""

__version__ = "0.1.0"
