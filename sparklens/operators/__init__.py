"""Reusable DataFrame operators: relational helpers, ranking, text, graph,
similarity, models, log parsing, validation and merging."""
