"""DataFrame transformations for splitting, profiling, metrics, bias analysis, explainability and monitoring."""
