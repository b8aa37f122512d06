"""Customer-file enrichment on Spark.

The package geocodes French customer addresses to commune (INSEE) and IRIS
area codes, estimates age and sex from first names and local demographics,
attaches neighbourhood statistics, and builds the summary reports that
describe the result. It also loads folders of raw CSV files into typed
tables. Every operator is a plain ``DataFrame -> DataFrame`` transformation
built from Spark's native expressions, so Catalyst prunes, pushes down and
plans the joins.
"""

__version__ = "0.1.0"
