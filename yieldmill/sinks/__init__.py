"""Output sinks: stored tables, text files and key-value hashes. Sinks never delete files."""
