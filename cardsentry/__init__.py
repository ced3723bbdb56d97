"""Card-transaction warehouse and fraud detection on Apache Spark.

The package turns daily feed deliveries (transaction text files, terminal
snapshots and passport blacklists) into a transaction fact, a type-2 history
of payment terminals and a deduplicated fraud report.  Every operator is a
function from DataFrames to a DataFrame, so Catalyst plans the whole job and
the work runs on the executors.

Subpackages:

* ``functions`` - column expressions (parsing, formatting, time arithmetic).
* ``sources``   - readers for the raw tables, delimited files, workbooks and
  delivery-folder listings.
* ``operators`` - staging, fact loads, terminal history, fraud rules, checks
  and reports.
* ``plans``     - the daily job, its replay over many dates, and the named
  queries built from the operators.
* ``streaming`` - the same jobs driven by Structured Streaming.
"""

__version__ = "0.1.0"
