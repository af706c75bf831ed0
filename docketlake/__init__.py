"""docketlake: civil-court record analytics on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions (``docketlake.operators``),
column expressions live in ``docketlake.functions``, table and file access in
``docketlake.sources``, end-to-end jobs that read the court tables and write their
outputs in ``docketlake.plans``, and Structured Streaming jobs in
``docketlake.streaming``.
"""

__version__ = "0.1.0"
