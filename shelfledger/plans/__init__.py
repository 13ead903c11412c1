"""Jobs that write to a target: load, build, merge and the daily run."""
