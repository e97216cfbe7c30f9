"""tastemap: review analytics on Spark.

Turns saved business-search responses and fetched review pages into a clean
listing table and review table, scores review sentiment with a pluggable batch
model, clusters businesses by location, popularity and sentiment, and
summarises each cluster for a dashboard.  Every step is a DataFrame -> DataFrame
function, so Catalyst plans the whole chain and executors do the work.

Layout:

* ``tastemap.sources``    declared-schema readers, search-response and review-page decoding
* ``tastemap.functions``  column expressions (text cleaning, sentiment signing, prices)
* ``tastemap.operators``  table operators (listings, worklists, statistics, clustering)
* ``tastemap.plans``      end-to-end jobs that take a data folder
* ``tastemap.streaming``  the same jobs over Structured Streaming sources
"""

__version__ = "0.1.0"
