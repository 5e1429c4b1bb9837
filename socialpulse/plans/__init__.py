"""Multi-step jobs: publishing metric tables and files, incremental refreshes, SQL metrics."""
