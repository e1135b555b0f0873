"""Sources and sinks: catalogue files, event logs, lake datasets, catalog tables."""
