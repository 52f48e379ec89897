"""farelane: a Spark-native warehouse for monthly taxi-trip files.

Monthly trip files land in partitioned bronze tables; composable DataFrame
operators clean and enrich them into a silver relation, build a
de-duplicated star schema (zone, payment type and rate code dimensions and
a trip fact), audit load coverage, run declarative data-quality checks and
answer questions about demand, revenue, tips, speed, duration and peak hours.

Every operator is a function from DataFrames to a DataFrame, so one Catalyst
plan covers a whole pipeline from the bronze scan to the report.
"""

__version__ = "0.1.0"
