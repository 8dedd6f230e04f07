"""DataFrame -> DataFrame operators: normalisation, views, quality checks, estimates."""
