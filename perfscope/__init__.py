"""perfscope: web request performance analytics on Spark.

Per-request telemetry (latency, CPU, memory, response size, status, tags and
timers) arrives as captured protocol-buffer packets. The library decodes and
normalizes them into a fact table, keeps mergeable time rollups, and answers
reports by host, server, script or tag: throughput, errors, traffic, tail
latency and the slowest scripts.

Every operator is a ``DataFrame -> DataFrame`` function so that the same code
serves batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
