"""tessera: retail and film-rental data jobs on Spark.

Raw sales files, customer dumps, profiles and a paged sales API flow through
bronze, silver and gold layers; analytic, approximate, graph, learning and
streaming jobs answer the business questions on top.  See the README.
"""
