"""scalehouse: a PySpark warehouse for weight-management programme data.

Bronze, silver and gold tables built from a document-store export, plus the
reports, data-quality checks, incremental merges, streams and models on top
of them. Query entry points live in ``scalehouse.jobs``.
"""

__version__ = "0.1.0"
