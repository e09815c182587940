"""Log migration from the event store, and reports on the store and its logs."""
