"""ordermart: a Spark-native order analytics library.

Raw order snapshots land as CSV, are loaded into a typed bronze table, cleaned
into one valid row per order (silver, ``stg_sales``) and aggregated into gold
marts that are checked and published together.  Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
