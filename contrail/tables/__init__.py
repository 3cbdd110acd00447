"""Tables: versioned Parquet tables with a change history, and catalog tables."""
