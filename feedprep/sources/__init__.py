"""Reading and writing: raw tables, CSV folders, snapshots, collections."""
