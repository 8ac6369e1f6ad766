"""Table, topic, snapshot and landing-file sources and sinks."""
