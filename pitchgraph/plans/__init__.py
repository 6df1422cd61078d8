"""Query plans: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``players`` and ``clubs`` work on the raw seasonal tables, ``graph`` on the saved graph,
``jobs`` chains them into the cleaning and graph-building jobs, and ``learning`` holds the
embedding and graph-network jobs.
"""
