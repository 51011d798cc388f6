"""DataFrame operators: scoping, profiling, chunking, comparison and repair."""
