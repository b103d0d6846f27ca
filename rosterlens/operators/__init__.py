"""General-purpose DataFrame operators. None requires an entire table or group to fit in a single task."""
