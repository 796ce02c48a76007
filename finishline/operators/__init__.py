"""DataFrame -> DataFrame operators of the ingestion flow, audits and reports."""
