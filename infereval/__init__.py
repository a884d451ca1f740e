"""Batch model inference and evaluation on Spark.

The package turns the work of evaluating classifiers and text generators into Spark jobs:
reading image folders, label files and corpora; preparing token-budgeted requests; exact,
reproducible splits and batches; applying user-supplied models in Arrow batches; and
reporting accuracy, ROUGE, token totals, throughput and latency.

Layout:

* ``sources``   -- readers and writers for the tables and files a run consumes or produces.
* ``functions`` -- column expressions and small per-row helpers (tokens, hashing, LCS, stems).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- runnable jobs that read a folder of tables and return a result DataFrame.
* ``streaming`` -- Structured Streaming versions of the log and generation summaries.
* ``llm``       -- operators on large text corpora (optional; nothing above needs it).
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
