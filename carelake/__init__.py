"""carelake: a Spark-native library for integrating and analysing healthcare records.

It reads raw patient, gender-lookup, condition, medication, symptom and visit
exports; conforms them to warehouse tables; unpacks and pivots packed symptom
scores; runs declarative data-quality checks; builds a wide patient table;
publishes tables to a warehouse; and answers questions about duplicates,
demographics, medication history and symptom severity.  Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
