"""Jobs: compositions of operators that read and write the system's tables."""
