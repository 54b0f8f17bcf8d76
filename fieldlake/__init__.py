"""fieldlake: snapshot lake and versioned warehouse jobs on Spark.

Recurring scrapes of semi-structured data (league tables, player statistics,
club finances, news) arrive as dated landing batches.  The jobs in this package
extract records from fetched pages, skip unchanged snapshots, reject incomplete
batches, clean and type values across raw, trusted and refined zones, reconcile
club names between feeds and keep type-2 history tables in a warehouse.
"""
