"""Structured Streaming versions of the feeds that must stay current as
documents arrive. Each job reads new files with the declared schema, keeps
its progress and state in a checkpoint folder, and can stop and restart at
any point without losing or double-counting a document."""
