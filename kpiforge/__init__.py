"""kpiforge: marketplace order analytics on Apache Spark.

Raw order exports and central-bank exchange rates go in; typed clean tables,
order and item fact tables, weekly KPIs, supplier scorecards, data-quality
history and a reconciliation gate come out.  Every transform is a lazy
DataFrame-to-DataFrame function built from Spark's built-in expressions, so
Catalyst prunes, pushes down and plans the work.
"""

__version__ = "0.1.0"
