"""Jobs that compose operators: the relation graph of one build, the batch
refresh of the marts, incremental merges and the per-query entry points."""
