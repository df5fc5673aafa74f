"""Insurance policy-book analytics on Spark DataFrames.

The package turns seven raw tables of a policy administration system
(products, insureds, policies, policy_status_history, coverages, premiums,
claims) into typed staging models, status history, the active book, monthly
KPI marts, dimensions and data-quality reports.  Every model is a lazy
``DataFrame -> DataFrame`` function built from Spark's own operators, so the
same code runs on a laptop and on a cluster.

Sub-packages:

* ``sources``   - declared raw schemas, Parquet/CSV readers and table writers
* ``functions`` - column expressions (calendar parts, age bands, KPI ratios)
* ``operators`` - the models: staging, history, active book, marts, checks
* ``plans``     - runnable jobs that read a folder of tables and compose models
* ``streaming`` - batch merges and Structured Streaming jobs for arriving rows
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
