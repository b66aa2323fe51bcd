"""shopsignal: product recommendation and review analytics on Spark.

The library turns raw review dumps, rating exports, product listings and
purchase rows into clean tables, content-similarity edges, blended per-user
recommendation lists, evaluation reports, streaming answers to rating events
and dashboard analytics. Every operator takes and returns Spark DataFrames;
nothing that grows with users or products is collected to the Spark driver.

Sub-packages:

* ``sources``   - table readers and writers, the review-dump parser, topic files
* ``functions`` - column helpers and distributed building blocks
* ``operators`` - cleaning, content features, scoring, evaluation, analytics
* ``streaming`` - Structured Streaming jobs over rating and recommendation topics
* ``plans``     - whole jobs that read a folder of tables and run the operators
"""

from shopsignal.config import ScoringConfig

__all__ = ["ScoringConfig"]
__version__ = "0.1.0"
