"""Sources and sinks: table directories, relational databases, workbooks and chunked delivery."""
