"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames; `queries` applies them to the tables in a folder. Documents have an
integer `doc_id` and a `text`; vectors have an integer `vec_id` and an `embedding`. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- empty input produces an empty result with the usual output schema;
- extra input columns are ignored, and any that share a name with an output column are overwritten;
- results are deterministic for a given input and seed; partitioning affects only floating-point rounding.

Intermediate results are written as Parquet to the shared `spark.checkpoint.dir` folder, so they survive executor loss.
"""
