"""Jobs that ingest delivered files into tables and publish reports."""
