"""Structured Streaming versions of the batch loads and rules.

Card transactions arrive up to a week late and must never be dropped, so there is no watermark and
Spark's state store would grow without bound. These jobs instead keep their state in Parquet tables
partitioned by day or key. Each micro-batch reads only the affected partitions and uses the same
operators as the batch jobs, so results do not depend on micro-batch boundaries.
"""
