"""Statistical models, fitted on aggregates computed in a single pass over the admissions."""
