"""userfeed: a Spark job library for a daily JSON user-profile ETL.

Profile feeds deliver JSON envelopes of user records. The library validates
and unnests them, flattens records to wide CSV, loads typed users rows with
bcrypt-hashed passwords and dense continuing ids, and computes five summary
reports (total, gender, age band by gender, city by gender, operating system)
that are rendered to a text summary and archived line by line. Every step is
a DataFrame function, so the same code runs as a daily batch or inside a
Structured Streaming ``foreachBatch``.
"""

__all__ = ["schema"]
