"""Data sources and sinks: input tables, the statistics service, files and workbooks."""
