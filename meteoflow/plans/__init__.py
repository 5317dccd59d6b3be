"""Multi-step jobs: the layered models, stored tables, incremental refresh and full runs."""
