"""tillroll: retail invoice-line analytics on Apache Spark.

The package turns raw invoice lines (worksheet text as landed from uploads)
into clean, typed lines and then into the analyses a retail team runs on
them: revenue reports, RFM customer features, k-means segments, segment
classifiers and their evaluation, a daily sales forecast, price
sensitivity and customer value.

Layout:

* ``tillroll.functions``   column expressions (parsing and normalising text)
* ``tillroll.sources``     readers for landed tables, workbooks and CSV drops,
                           and the CSV export sink
* ``tillroll.operators``   DataFrame -> DataFrame building blocks
* ``tillroll.plans``       whole jobs that read a tables folder and return a result
* ``tillroll.streaming``   incremental versions of cleaning and the running reports
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
