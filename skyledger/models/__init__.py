"""The six models: two staging views, the combined table and three dashboard marts."""
