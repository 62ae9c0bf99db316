"""Data sources and sinks: landing files, stored tables and topics."""
