"""The warehouse's models and jobs, composed from the operators: staging,
silver and gold models, analytical reports, load audits, diagnostics, the
quality suite, ingestion and layout."""
