"""Refinery: a Spark-native ingest, validate, quarantine and repair library.

Raw feed records land in a *bronze* table that keeps every record as delivered,
with its source, load time and a processing status. Jobs derive typed *silver*
tables from the records that are still ``new``, route rows that break a rule to a
quarantine, repair what can be repaired, and record each record's outcome back in
bronze so that reruns neither lose nor double anything.

Every building block is a plain ``DataFrame -> DataFrame`` function on stock
Apache Spark; reads and writes sit at the edges (``refinery.sources``).
"""

__version__ = "0.1.0"
