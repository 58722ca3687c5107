"""laborlens: labor-market analytics on Spark.

Cleans survey microdata and statistical workbooks whose layouts drift between
years, joins them into state, year and occupation tables, and derives jobless
rates, real wage growth, demographic profiles, distributions, correlations and
boosted-tree models of state unemployment, all as DataFrame operators.
"""

__version__ = "0.1.0"
