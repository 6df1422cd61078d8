"""Reusable DataFrame operators: profiling, cleaning, imputation, sampling, graph
construction and validation, ranking, embeddings and graph learning."""
