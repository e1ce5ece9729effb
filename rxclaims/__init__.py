"""rxclaims: pharmacy-claims processing on Apache Spark.

Raw claim lines are validated, pseudonymised and merged into one dispense per
patient, product and fill day; dispenses are summarised into one era per
patient and generic drug. Every step is a function from DataFrames to
DataFrames so that Catalyst plans the whole job; sources, sinks and the
incremental (Structured Streaming) runner sit around that core.
"""

__all__ = ["schemas"]
