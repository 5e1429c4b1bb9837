"""DataFrame-to-DataFrame jobs: staging, metrics, graph scores and data-quality checks."""
