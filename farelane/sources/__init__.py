"""Readers and writers: warehouse tables, monthly trip files, zone CSVs,
fixed code lookups and the table sinks (partition replace, overwrite, CSV
export, schema evolution)."""
