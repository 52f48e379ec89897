"""Structured Streaming jobs: ingest monthly files as they land, maintain
the de-duplicated fact from streamed bronze rows, and keep running hourly
pickup counts. Every job checkpoints its progress, so a restart resumes
where it stopped without reading a file twice or counting a row twice."""
