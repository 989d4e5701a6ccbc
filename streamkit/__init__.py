"""streamkit: stream and table analytics for road-traffic and event feeds on Spark.

Every operator is a plain function from DataFrame to DataFrame.  The same
function accepts a batch DataFrame (a table) or a streaming DataFrame (a
topic, a socket or a replayed folder) wherever Structured Streaming allows
it; the batch form is what the jobs in :mod:`streamkit.plans` run over
whole tables.

Layout:

* :mod:`streamkit.sources`   readers and writers: parquet tables, Kafka,
  sockets, JDBC, console, replayable file streams.
* :mod:`streamkit.functions` column expressions shared by the operators
  (text splitting, number checks, time conversion).
* :mod:`streamkit.operators` the operators: ingest, filters, windows,
  top-N, joins, per-key sequence scans, sketches, graph and model jobs.
* :mod:`streamkit.streaming` stateful stream processors and stream runners
  (checkpointed sinks, upserts, watermark side outputs).
* :mod:`streamkit.plans`     the named jobs, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
"""

__all__ = ["session"]
