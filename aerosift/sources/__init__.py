"""Table sources and sinks: files, workbooks, databases and the warehouse."""
