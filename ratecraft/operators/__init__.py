"""DataFrame operators: validation, enrichment, sampling, splitting, effects, evaluation."""
