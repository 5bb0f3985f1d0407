"""dwellkit: flyer dwell-time analytics on Apache Spark.

Client apps post batches of user-behaviour events. dwellkit ingests them into
an append-only event log, resolves that log into a keyed store where the
latest write of each event key wins, pairs each user's neighbouring events on
a flyer and reports the average time each user spends on a flyer. The same
DataFrame transforms run as batch jobs and inside Structured Streaming
micro-batches.
"""

__version__ = "0.1.0"
