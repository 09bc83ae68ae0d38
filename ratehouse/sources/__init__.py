"""Data sources and sinks: Parquet tables, XML documents, the publisher, databases and a message broker."""
