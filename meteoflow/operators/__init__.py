"""DataFrame -> DataFrame operators: typing, staging, enrichment, marts, checks, narratives."""
