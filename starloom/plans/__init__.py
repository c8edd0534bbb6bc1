"""Table-level pipelines that compose the operators: cleansing, star schema, audit, reports."""
