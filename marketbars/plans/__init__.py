"""Jobs that chain the operators, sources and sinks into end-to-end steps."""
