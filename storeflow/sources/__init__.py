"""Table reads, landed pages, workbooks and sinks."""
