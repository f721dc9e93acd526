"""ledgerlake: warehouse jobs for a subscription invoicing product, written as Spark DataFrame plans.

Layers:
  sources/    readers for document snapshots and event exports, and the versioned Parquet store
  functions/  column expressions (Extended-JSON unwrapping, id normalisation, enums, quantiles)
  operators/  DataFrame -> DataFrame building blocks (typing, identity, subscriptions, metrics, ...)
  plans/      whole jobs over a folder of input tables, one function per published table or report
  streaming/  Structured Streaming forms of the event and request jobs
"""

__version__ = "0.1.0"
