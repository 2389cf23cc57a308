"""Sources and sinks: declared table schemas, readers, role binding, CSV and storage."""
