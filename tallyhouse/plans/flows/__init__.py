"""Traffic profiling and attack detection evaluation for labelled network flows."""
