"""DataFrame operators: catalogues, spatial joins, current readings, series, quality checks,
sketches, connected components and learning helpers."""
