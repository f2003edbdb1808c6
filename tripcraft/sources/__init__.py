"""Sources and sinks: the monthly trip archive, tables by name, the trip
message topic, and CSV reports."""
