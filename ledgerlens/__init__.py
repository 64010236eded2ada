"""ledgerlens: retail-banking customer analytics on Apache Spark.

Raw feeds (customer master, loan-campaign labels, the transaction ledger as
delivered text, mobile-app events, assistant chat turns) are typed and
validated, turned into per-customer feature tables, and used for stress
scoring, life-stage segmentation, anomaly alerts, narration categorisation,
loan propensity and product recommendation with a stress guardrail,
relationship-manager portfolio tables and chat-text extraction jobs.

Every job is a function of DataFrames written with Spark's DataFrame, SQL,
window and ML primitives; the sub-packages are

* ``sources``   - schema-checked readers, ledger typing, atomic table sinks
* ``functions`` - column expressions (parsing, bands, keyword rules, text)
* ``operators`` - reusable distributed operators (top-k, statistics,
  metrics, splits, isolation forest)
* ``plans``     - the batch jobs, one function per published query
* ``streaming`` - Structured Streaming forms of the ingest and alert jobs
"""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Functions that run inside Python workers (grouped pandas functions, the
# isolation-forest scorer, streaming state functions) are shipped by value,
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
