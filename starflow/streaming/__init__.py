"""Structured Streaming versions of the silver load, the units report and the
gold upsert. Each keeps its progress in a checkpoint folder, so a stopped
stream resumes where it stopped."""
