"""tabulon: batch reports over text, student marks, travel, medals and building sensors, on Spark.

The package is organised in layers:

* ``tabulon.functions``: column expressions (text splitting, lenient number
  reading, the report rules);
* ``tabulon.sources``: raw tables, text files, feed parsers and writers;
* ``tabulon.operators``: top-k, latest version per key, graph rounds;
* ``tabulon.plans``: the reports, as functions from DataFrames to lazy DataFrames
  (``tabulon.plans.from_feeds`` runs them straight from the raw feed lines);
* ``tabulon.streaming``: the reports that are kept current as data streams in.

``python -m tabulon list`` lists the reports and ``python -m tabulon run`` runs one.
"""

__version__ = "0.1.0"
