"""Jobs built from the operators: movie catalogue and step-tracker pipelines.

Each job function takes a SparkSession and the folder holding the input tables
(``<name>.parquet``), runs its steps (writes and catalog registration included) in
a fresh folder under the session's checkpoint directory, and returns its result.
"""
