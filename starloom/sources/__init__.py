"""File and database readers, table storage and result exports."""
