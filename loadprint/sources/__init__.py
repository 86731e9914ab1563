"""Sources and sinks: readers for raw input layouts and storage formats for feature tables."""
