"""fleetlens: fleet-wide log, inventory and configuration analytics on Spark.

Every operator is a function from DataFrames to a DataFrame, built from
Spark's own expressions so that Catalyst can prune, push down and
code-generate the whole plan.  Jobs in :mod:`fleetlens.plans` read the
collected tables from a folder and run the operators over all of them.
"""

__version__ = "0.1.0"
