"""General DataFrame operators, free of trip column names: conforming
schemas, size-checked broadcast joins, latest-row de-duplication, ranking,
keyed merges, availability classification, data-quality checks and median
imputation."""
