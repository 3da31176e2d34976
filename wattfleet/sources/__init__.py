"""Data sources and sinks: log files, captured gateway replies, the store and text exports."""
