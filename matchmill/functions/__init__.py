"""Row-level expressions; all of them run in the JVM."""
