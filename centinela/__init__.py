"""centinela: disease-surveillance analytics on Spark.

Notifications of notifiable diseases are ingested from a keyed message
stream, merged into cases, reconciled with laboratory results and turned
into alerts, epidemic curves, endemic corridors and grid-based risk maps.
Every step is a DataFrame-to-DataFrame operator so Catalyst plans the whole
chain and the work is spread over the cluster.

Layout:
    functions/  column expressions (IDs, dates, text, geometry, hashing)
    operators/  DataFrame operators (cases, labs, alerts, curves, spatial, model)
    sources/    readers and writers (tables, files, JDBC, catalog)
    streaming/  Structured Streaming jobs (bronze ingest, running counts)
    plans/      end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
