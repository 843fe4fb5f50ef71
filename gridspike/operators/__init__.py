"""DataFrame -> DataFrame operators: reports, series windows, ingest, weather, evaluation."""
