"""riskloom: payment-risk analytics as Spark DataFrame and Structured Streaming jobs.

Raw payment messages are validated and deduplicated, point-in-time customer,
device, location and merchant features are computed against stored history,
rules and an isolation forest score each payment, and the resulting decisions
feed alerts, audit trails, investigation queries and detection-quality reports.

Every operator is a function from DataFrames (plus plain settings) to a
DataFrame, so jobs compose with ``DataFrame.transform`` and run unchanged on a
laptop or a cluster.
"""

__version__ = "0.1.0"
