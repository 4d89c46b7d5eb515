"""Other ingested feeds: the event planner, mailbox probes and agreement texts."""
