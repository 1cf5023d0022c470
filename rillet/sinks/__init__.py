"""Writers: console, text files, databases, queues, key-value hashes and
declared tables."""
